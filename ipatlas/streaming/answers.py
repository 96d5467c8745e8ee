"""Geolocate a request stream. The output is append-only, with exactly one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ipatlas.operators.as_of import (
    answer_as_of,
    prune_snapshots,
    build_snapshot_locator,
)
from ipatlas.operators.locate import ANSWER_COLUMNS, Locator
from ipatlas.operators.snapshots import FooterCountSnapshots
from ipatlas.session import with_aggregate_pushdown
from ipatlas.sources.tables import Tables
from ipatlas.sources.versioned import AppendTable
from ipatlas.streaming.job import LocatingJob, StreamingJob
from ipatlas.streaming.live import (
    IndexVersionManager,
    LiveLocator,
    get_snapshots_version,
)

_ANSWER_SCHEMA = ", ".join(f"{name} STRING" for name in ANSWER_COLUMNS)


class AnswerRequests(LocatingJob):
    """Geolocates requests as they arrive, using the tables served at processing time."""

    def __init__(self, spark: SparkSession, folder: str, locator: LiveLocator):
        super().__init__(spark, folder, locator)
        schema = f"request_id BIGINT, ts TIMESTAMP, ip STRING, {_ANSWER_SCHEMA}"
        self.table = AppendTable(spark, f"{folder}/answers", schema)

    def update(self, batch: DataFrame, batch_id: int, locator: Locator) -> None:
        self.table.write(batch_id, locator.locate(batch))


class AnswerWhenLogged(StreamingJob):
    """Geolocates each request with a point-in-time lookup in the snapshots published as of its ``logged_at``.

    New snapshots in ``data_dir`` are picked up on each micro-batch. Because snapshots are selected by ``logged_at``,
    processing a backlog gives the same results as processing it in real time.
    """

    def __init__(self, spark: SparkSession, folder: str, data_dir: str):
        super().__init__(spark, folder)
        self.data_dir = data_dir
        schema = (
            f"request_id BIGINT, blocks_date DATE, places_date DATE, {_ANSWER_SCHEMA}"
        )
        self.table = AppendTable(spark, f"{folder}/answers", schema)
        self._indexes = IndexVersionManager(spark)
        self._tables_session = with_aggregate_pushdown(spark)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tables = Tables(self._tables_session, self.data_dir)
        version = get_snapshots_version(tables)
        snapshots = (
            FooterCountSnapshots(table.rows) for table in (tables.blocks, tables.places)
        )
        blocks, places = prune_snapshots(batch, "logged_at", *snapshots)
        index_version = (version, tuple(blocks.dates), tuple(places.dates))
        with self._indexes.lease(
            lambda: index_version,
            lambda: build_snapshot_locator(blocks, places, to_store=True),
        ) as locator:
            self.table.write(
                batch_id, answer_as_of(batch, "logged_at", blocks, places, locator)
            )

    def close(self) -> None:
        self._indexes.close()
