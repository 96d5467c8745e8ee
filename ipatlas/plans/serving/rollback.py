"""A rollback drill for the release store: publish, simulate a failed rerun, then roll back."""

from __future__ import annotations

import logging
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.errors import MissingInput
from ipatlas.functions.ipv4 import with_ip_num
from ipatlas.session import run_in_parallel
from ipatlas.sources.datasets import BLOCKS, PLACES, Dataset
from ipatlas.sources.releases import ReleaseStore, StoredRelease
from ipatlas.sources.tables import Tables
from ipatlas.storage import checkpoint, new_folder_path, temporary_storage

log = logging.getLogger(__name__)

_REPORT_SCHEMA = pa.schema(
    {
        "snapshot_date": pa.date32(),
        "action": pa.string(),
        "live_date": pa.date32(),
        "blocks": pa.int64(),
        "places": pa.int64(),
        "found_requests": pa.int64(),
    }
)


class _SimulatedPublishError(Exception):
    """Raised to deliberately interrupt a publish."""


def publish_and_roll_back(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every snapshot date, simulate a failed rerun of the live release, then roll that release back.

    Returns one row per ``action`` (``publish``, ``failed_rerun`` or ``roll_back``) describing the release a new reader
    would see afterwards: its ``live_date``, its ``blocks`` and ``places`` counts, and the ``found_requests`` from
    looking up the full request log against it. Dates missing either table are logged and not published. The rollback
    really does withdraw the live release, so run this against a dedicated store.
    """
    tables = Tables(spark, data_dir)
    root = output_dir or new_folder_path(spark, "releases")
    history = []
    store = ReleaseStore(spark, root)
    snapshots = (tables.blocks.rows, tables.places.rows)
    for day in sorted({*tables.blocks.dates, *tables.places.dates}):
        try:
            store.publish(day, *snapshots)
        except MissingInput as exc:
            log.warning("%s is not published: %s", day, exc)
        history.append((day, "publish", ReleaseStore(spark, root).live()))
    if live_release := store.live():
        with suppress(_SimulatedPublishError):
            store.publish(live_release.day, *snapshots, on_stored=_interrupt_publish)
        history.append(
            (live_release.day, "failed_rerun", ReleaseStore(spark, root).live())
        )
        store.withdraw(live_release.day)
        history.append(
            (live_release.day, "roll_back", ReleaseStore(spark, root).live())
        )

    # Stored releases are immutable, so compute metrics once per release, even if it was live several times.
    releases = list({release for _, _, release in history})
    with temporary_storage(spark):
        addresses = checkpoint(with_ip_num(tables.requests).groupBy("ip_num").count())
        metrics = dict(
            zip(
                releases,
                run_in_parallel(
                    spark,
                    *(
                        partial(_compute_release_metrics, release, addresses)
                        for release in releases
                    ),
                ),
            )
        )
    report = [
        dict(zip(_REPORT_SCHEMA.names, (day, action, *metrics[release])))
        for day, action, release in history
    ]
    return spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_SCHEMA))


def _interrupt_publish(_stored: Dataset) -> None:
    raise _SimulatedPublishError


def _compute_release_metrics(
    release: StoredRelease | None, addresses: DataFrame
) -> tuple:
    if release is None:
        return None, 0, 0, 0
    with temporary_storage(release.spark):
        # Disable broadcasting: releases are processed in parallel, so their indexes would accumulate in driver memory.
        locator = release.locator(place_columns=(), may_broadcast=False)
        (found_requests,) = locator.found(addresses).agg(F.sum("count")).first()
    return (
        release.day,
        release.rows(BLOCKS).count(),
        release.rows(PLACES).count(),
        found_requests or 0,
    )
