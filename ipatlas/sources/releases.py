"""A release store that publishes blocks and places atomically and supports rolling back a bad release.

Each release is immutable and has its own folder under ``<root>/releases``. ``<root>/log`` is a commit log with one
numbered entry per action. Each entry lists the active releases after that action; the last one listed is live.
Committing that small entry is the only step visible to readers, so the store behaves the same on HDFS and on object
stores, and later commits never affect a release that a reader has already opened.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ipatlas.errors import MissingInput
from ipatlas.functions.answers import NAME_COLUMNS
from ipatlas.operators.locate import Locator
from ipatlas.operators.snapshots import Snapshots
from ipatlas.sources.datasets import BLOCKS, PLACES, Dataset
from ipatlas.storage import (
    exists,
    glob_paths,
    resolve_hadoop_path,
    read_text,
    cleanup_on_failure,
    write_text,
)

log = logging.getLogger(__name__)

_ENTRY_FILE_NAME = "entry.json"


@dataclass(frozen=True)
class StoredRelease:
    """An immutable snapshot of the blocks and places published for one day."""

    spark: SparkSession = field(compare=False, repr=False)
    day: dt.date
    folder: str

    def rows(self, dataset: Dataset) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{dataset.name}")

    def locator(
        self, place_columns: Sequence[str] = NAME_COLUMNS, may_broadcast: bool = True
    ) -> Locator:
        """Build a locator for this release; see :meth:`Locator.build`."""
        return Locator.build(
            self.rows(BLOCKS), self.rows(PLACES), place_columns, may_broadcast
        )


class ReleaseStore:
    """Manages the releases under a root folder. Concurrent writers are safe on file systems with atomic rename."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._known_actions: int | None = None

    def publish(
        self,
        day: dt.date,
        blocks: DataFrame,
        places: DataFrame,
        on_stored: Callable[[Dataset], None] | None = None,
    ) -> None:
        """Publish both tables' snapshots for ``day`` as the live release, replacing any earlier release of that day.

        Raises ``MissingInput`` if either table has no rows with that ``snapshot_date``. On failure, readers are
        unaffected and partial output is deleted. ``on_stored`` is called after each table is written.
        """
        with cleanup_on_failure(self.spark, f"{self.root}/releases/{day}") as folder:
            for dataset, df in ((BLOCKS, blocks), (PLACES, places)):
                observation = Observation()
                snapshot_df = (
                    Snapshots(df)
                    .on(day)
                    .observe(observation, F.count("*").alias("rows"))
                )
                snapshot_df.write.parquet(f"{folder}/{dataset.name}")
                if not observation.get["rows"]:
                    raise MissingInput(
                        f"dataset {dataset.name!r} has no rows for {day}"
                    )
                if on_stored:
                    on_stored(dataset)
        self._record(
            "publish",
            day,
            [{"day": day.isoformat(), "folder": folder.rpartition("/")[2]}],
        )

    def withdraw(self, day: dt.date) -> bool:
        """Withdraw a day's release, rolling back to the previous one if it was live. No data is read or moved.

        Returns ``False`` and changes nothing if the day was never published or is already withdrawn.
        """
        return self._record("withdraw", day, [])

    def live(self) -> StoredRelease | None:
        """Return the release that currently serves lookups, or ``None`` if there is none."""
        return next(reversed(self.standing()), None)

    def standing(self) -> list[StoredRelease]:
        """Return the active (not withdrawn) releases in publication order."""
        releases = (
            (dt.date.fromisoformat(entry["day"]), entry["folder"])
            for entry in self._standing(self.version())
        )
        return [
            StoredRelease(self.spark, day, f"{self.root}/releases/{name}")
            for day, name in releases
        ]

    def locator(self) -> Locator:
        """Build a locator for the live release. Raises ``MissingInput`` if there is none."""
        if (release := self.live()) is None:
            raise MissingInput(f"no release is live at {self.root}")
        return release.locator()

    def version(self) -> int:
        """Return the number of committed actions. The log is listed once; later calls only probe for newer entries."""
        latest_version = self._known_actions
        if latest_version is None:
            entry_paths = glob_paths(
                self.spark, f"{self.root}/log/[0-9]*/{_ENTRY_FILE_NAME}"
            )
            latest_version = max(
                (int(path.split("/")[-2]) for path in entry_paths), default=0
            )
        while exists(
            self.spark, f"{self._entry_folder(latest_version + 1)}/{_ENTRY_FILE_NAME}"
        ):
            latest_version += 1
        self._known_actions = latest_version
        return latest_version

    def _record(self, action: str, day: dt.date, new_releases: list[dict]) -> bool:
        """Commit an action to the log, retrying on write conflicts. Return ``False`` if it would be a no-op."""
        while True:
            version = self.version()
            current = self._standing(version)
            updated = [
                release for release in current if release["day"] != day.isoformat()
            ] + new_releases
            if updated == current:
                return False
            if self._claim(
                version + 1,
                {"action": action, "day": day.isoformat(), "standing": updated},
            ):
                log.info(
                    "%s %s: the live release is %s",
                    action,
                    day,
                    updated[-1]["day"] if updated else "none",
                )
                return True

    def _claim(self, version: int, entry: dict) -> bool:
        """Try to commit ``entry`` as ``version`` and return whether it succeeded.

        A rename never overwrites a non-empty folder, so reading the entry back shows which writer won the race.
        """
        with cleanup_on_failure(self.spark, f"{self.root}/log/_draft") as draft_folder:
            entry_json = json.dumps(entry | {"draft": draft_folder.rpartition("/")[2]})
            write_text(self.spark, f"{draft_folder}/{_ENTRY_FILE_NAME}", entry_json)
            file_system, target_path = resolve_hadoop_path(
                self.spark, self._entry_folder(version)
            )
            file_system.rename(
                resolve_hadoop_path(self.spark, draft_folder)[1], target_path
            )
            return (
                read_text(
                    self.spark, f"{self._entry_folder(version)}/{_ENTRY_FILE_NAME}"
                )
                == entry_json
            )

    def _standing(self, version: int) -> list[dict]:
        if not version:
            return []
        return json.loads(
            read_text(self.spark, f"{self._entry_folder(version)}/{_ENTRY_FILE_NAME}")
        )["standing"]

    def _entry_folder(self, version: int) -> str:
        return f"{self.root}/log/{version:010d}"
