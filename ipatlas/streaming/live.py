"""Locators that pick up table refreshes without a stream restart and clean up stale indexes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ipatlas.operators.locate import Locator
from ipatlas.sources.releases import ReleaseStore
from ipatlas.sources.served import ServedTables
from ipatlas.sources.tables import Tables
from ipatlas.storage import WorkingData, get_table_version


@dataclass
class _RefCountedIndex:
    """A materialized index version. ``users`` counts one reference per lease, plus one while it is the latest."""

    version: Hashable
    locator: Locator
    files: WorkingData
    users: int = 1


class IndexVersionManager:
    """Caches the latest index version in the shared folder, retaining older versions only while a batch uses them.

    Multiple streams can share one manager, in which case each version is built only once.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._lock = spark, threading.RLock()
        self._latest: _RefCountedIndex | None = None

    @contextmanager
    def lease(
        self, get_version: Callable[[], Hashable], build_locator: Callable[[], Locator]
    ) -> Iterator[Locator]:
        """Yield the current version's locator, building it if needed. Its files are not deleted while it is leased."""
        with self._lock:
            # Read the version first so it is never newer than the indexed data. At worst this costs one extra rebuild.
            current_version = get_version()
            if self._latest is None or self._latest.version != current_version:
                new_index = self._built(current_version, build_locator)
                self.close()
                self._latest = new_index
            index = self._latest
            index.users += 1
        try:
            yield index.locator
        finally:
            self._leave(index)

    def close(self) -> None:
        """Release the manager's reference to the latest index. The next lease builds a new one."""
        with self._lock:
            latest, self._latest = self._latest, None
            if latest:
                self._leave(latest)

    def _built(
        self, version: Hashable, build_locator: Callable[[], Locator]
    ) -> _RefCountedIndex:
        working_data = WorkingData(self._spark)
        try:
            with working_data.collecting():
                return _RefCountedIndex(version, build_locator().stored(), working_data)
        except BaseException:
            working_data.release()
            raise

    def _leave(self, index: _RefCountedIndex) -> None:
        with self._lock:
            index.users -= 1
            if not index.users:
                index.files.release()


class LiveLocator:
    """Provides each batch with an up-to-date locator, rebuilding the index only when the tables have changed.

    Change detection takes a few fixed-size lookups, regardless of table size or file count.
    """

    def __init__(
        self,
        spark: SparkSession,
        get_version: Callable[[], Hashable],
        build_locator: Callable[[], Locator],
    ):
        self._version = get_version
        self._build = build_locator
        self._indexes = IndexVersionManager(spark)

    @classmethod
    def of_database(cls, served_tables: ServedTables) -> LiveLocator:
        """Track the served database tables."""
        return cls(served_tables.spark, served_tables.version, served_tables.locator)

    @classmethod
    def of_releases(cls, store: ReleaseStore) -> LiveLocator:
        """Track a store's live release across publishes and rollbacks. Both tables always come from the same day."""
        return cls(store.spark, store.version, store.locator)

    @classmethod
    def of_snapshots(cls, spark: SparkSession, data_dir: str) -> LiveLocator:
        """Track the current snapshots of the Parquet tables."""
        return cls(
            spark,
            lambda: get_snapshots_version(Tables(spark, data_dir)),
            lambda: Tables(spark, data_dir).locator(),
        )

    def lease(self) -> AbstractContextManager[Locator]:
        """Lease a locator for the current tables for the duration of a ``with`` block."""
        return self._indexes.lease(self._version, self._build)

    def current(self) -> Locator:
        """Return a locator that is valid until the tables next change. Can also be used to prebuild the index."""
        with self.lease() as locator:
            return locator

    def close(self) -> None:
        """Delete the index once no batch is using it. Call this after the streams have stopped."""
        self._indexes.close()


def get_snapshots_version(tables: Tables) -> Hashable:
    """Return a token that changes when ``get_table_version`` detects a new or rewritten blocks or places snapshot."""
    return tuple(
        get_table_version(tables.spark, tables.path(name))
        for name in ("ip_blocks", "geo_places")
    )
