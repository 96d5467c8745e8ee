"""Replace, patch and read database tables over JDBC."""

from __future__ import annotations

import logging
import re
import threading
import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipatlas.errors import MissingInput
from ipatlas.sources.jdbc import DERBY_URL, MYSQL_URLS, Connection, KeyRange, plain_name

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.ipatlas.jdbc."
CHANGE_COLUMN = "change_kind"

TableKey = str | Sequence[str]

_VERSIONS_TABLE = "table_versions"
_JDBC_BATCH_SIZE = "10000"

# Serialize DDL: two loads may race to create the versions table, and Derby deadlocks on concurrent schema changes.
_ddl_lock = threading.RLock()


class ChangeKind(IntEnum):
    """The operation that a patch applies to a row."""

    DELETE, UPDATE, INSERT = range(3)


@dataclass(frozen=True)
class Database:
    """A JDBC database that hosts the served tables.

    ``options`` are Spark's JDBC options, such as ``user``, ``password`` and ``driver``. ``create_table_options``
    is appended to ``CREATE TABLE``. For MySQL and MariaDB it defaults to ``CHARACTER SET utf8mb4``, which supports
    all Unicode names. ``connections`` limits how many tasks read or write one table concurrently.

    Tasks never write directly to a served table. They load a staging table, which is validated and then either
    renamed into place or applied in one transaction, so readers always see a complete table.

    A ``key`` consists of one or more non-null integer columns that together uniquely identify a row.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    create_table_options: str = ""
    connections: int = 8

    @classmethod
    def embedded(cls) -> Database:
        """Create an in-memory Derby database. It is private to this process, so it only works in local mode."""
        # Derby stores text as CLOB, which it cannot compare, so predicate pushdown must be disabled.
        options = {
            "driver": "org.apache.derby.jdbc.EmbeddedDriver",
            "pushDownPredicate": "false",
        }
        return cls(f"jdbc:derby:memory:ipatlas_{uuid.uuid4().hex};create=true", options)

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by ``spark.ipatlas.jdbc.<option>``, or ``None`` if ``url`` is not set."""
        if not spark.conf.get(f"{SETTINGS_PREFIX}url", None):
            return None
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url")
        create_table_options = options.pop("createTableOptions", "")
        return cls(
            url,
            options,
            create_table_options,
            int(options.pop("numPartitions", cls.connections)),
        )

    @classmethod
    def for_session(cls, spark: SparkSession) -> Database:
        """Return the configured database, falling back to a new embedded database in local mode."""
        if database := cls.configured(spark):
            return database
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise MissingInput(
                f"set {SETTINGS_PREFIX}url: executors cannot reach an embedded database"
            )
        return cls.embedded()

    @property
    def table_options(self) -> str:
        """The options appended to ``CREATE TABLE``."""
        return self.create_table_options or (
            "CHARACTER SET utf8mb4" if self.url.startswith(MYSQL_URLS) else ""
        )

    def replace(self, rows: DataFrame, table: str, key: TableKey) -> None:
        """Replace the table's contents with ``rows``."""
        self.stage(rows, table, key)
        self.promote(rows.sparkSession, table)

    def stage(self, rows: DataFrame, table: str, key: TableKey) -> None:
        """Write a full load or a change set to the staging table, overwriting any leftovers from an earlier run.

        A unique index is then created on the key, so that key ranges can be read without a full scan. Indexing fails
        if a task was lost just after its commit and the retry inserted duplicates. In that case only the affected
        rows are deleted and rewritten. Raises ``ValueError`` if ``rows`` itself contains duplicate keys.
        """
        staging_table = _staged(table)
        key = _normalize_key(key)
        with self._schema_change():
            self._write(rows.limit(0), staging_table, "overwrite")
        self._write(rows, staging_table, "append")
        while not self._index(rows.sparkSession, staging_table, key):
            self._rewrite_doubled(rows, staging_table, key)

    def promote(self, spark: SparkSession, table: str) -> None:
        """Atomically replace the served table with the staging table and assign it a new version."""
        with _ddl_lock, self._connect(spark) as connection:
            if not connection.columns(_VERSIONS_TABLE):
                connection.run(
                    f"CREATE TABLE {_VERSIONS_TABLE} (table_name VARCHAR(128), version CHAR(32))"
                )
            connection.run(
                *build_swap_statements(
                    self.url, table, bool(connection.columns(table))
                ),
                *_build_version_statements(table),
            )

    def absorb(self, spark: SparkSession, table: str, key: TableKey) -> None:
        """Insert the staged rows into the served table in one transaction, skipping keys that already exist."""
        with self._connect(spark) as connection:
            self._apply(
                connection,
                table,
                [_build_staged_insert(connection, table, _normalize_key(key))],
            )

    def patch(
        self, changes: DataFrame, table: str, key: TableKey
    ) -> dict[ChangeKind, int]:
        """Apply deletes, updates and inserts to the served table in one transaction and return the count of each.

        ``changes`` has the table's columns plus a :class:`ChangeKind` in ``change_kind``. Other rows are untouched.
        An empty change set leaves the table version unchanged, which avoids downstream rebuilds.
        """
        self.stage(changes, table, key)
        staging_table, key = _staged(table), _normalize_key(key)
        with self._connect(changes.sparkSession) as connection:
            (kind_column,) = connection.quoted([CHANGE_COLUMN])
            match_clause = (
                f"FROM {staging_table} s WHERE {connection.same_key(key, 's', table)}"
            )
            value_columns = connection.quoted(
                [name for name in connection.columns(table) if name not in key]
            )
            assignments = ", ".join(
                f"{column} = (SELECT s.{column} {match_clause})"
                for column in value_columns
            )
            statements = [
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 {match_clause} AND s.{kind_column} = {ChangeKind.DELETE})",
                f"UPDATE {table} SET {assignments} WHERE EXISTS (SELECT 1 {match_clause} AND s.{kind_column} = {ChangeKind.UPDATE})",
                f"{_build_staged_insert(connection, table, key)} AND s.{kind_column} = {ChangeKind.INSERT}",
            ]
            return dict(zip(ChangeKind, self._apply(connection, table, statements)))

    def version(self, spark: SparkSession, table: str) -> str | None:
        """Return a token that changes whenever the table does, or ``None`` if the table was never served."""
        with self._connect(spark) as connection:
            query = f"SELECT MAX(version) FROM {_VERSIONS_TABLE} WHERE table_name = '{plain_name(table)}'"
            return (
                connection.row(query)[0]
                if connection.columns(_VERSIONS_TABLE)
                else None
            )

    def columns(self, spark: SparkSession, table: str) -> list[str]:
        """Return the table's column names, or an empty list if it does not exist."""
        with self._connect(spark) as connection:
            return connection.columns(table)

    def scan(
        self,
        spark: SparkSession,
        table: str,
        key: TableKey,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Read a table in parallel, partitioned by the quantiles of its key. Only ``columns`` are fetched."""
        with self._connect(spark) as connection:
            if not connection.columns(table):
                raise MissingInput(f"the database has no table {table}")
            key_ranges = connection.key_quantiles(
                table, _normalize_key(key), self.connections
            )
            predicates = [
                key_range.condition(connection.quoted(_normalize_key(key)))
                for key_range in key_ranges
            ]
        properties = {"fetchsize": _JDBC_BATCH_SIZE, **self.options}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        ).select(*columns)

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        options = {
            "batchsize": _JDBC_BATCH_SIZE,
            "createTableOptions": self.table_options,
            **self.options,
        }
        options |= {
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
        }
        rows.write.format("jdbc").options(**options).mode(mode).save()

    def _index(self, spark: SparkSession, table: str, key: Sequence[str]) -> bool:
        with self._schema_change(), self._connect(spark) as connection:
            return connection.try_unique_index(
                build_index_statement(table, ", ".join(connection.quoted(key)))
            )

    def _rewrite_doubled(
        self, rows: DataFrame, staging_table: str, key: Sequence[str]
    ) -> None:
        """Find duplicate keys in the database and rewrite their rows, limiting the delete and re-read to that range."""
        spark = rows.sparkSession
        duplicates_table = f"{staging_table}_doubled"
        with self._connect(spark) as connection:
            key_sql = ", ".join(connection.quoted(key))
            with self._schema_change():
                self._write(rows.select(*key).limit(0), duplicates_table, "overwrite")
            connection.run(
                f"INSERT INTO {duplicates_table} SELECT {key_sql} FROM {staging_table} GROUP BY {key_sql} HAVING COUNT(*) > 1"
            )
            self._index(spark, duplicates_table, key)
            duplicate_keys = self.scan(spark, duplicates_table, key)
            min_key, max_key, key_count = duplicate_keys.select(
                F.min(F.struct(*key)), F.max(F.struct(*key)), F.count("*")
            ).first()
            key_range = KeyRange.between(min_key, max_key)
            rewrite_df = (
                rows.filter(key_range.condition(key))
                .join(duplicate_keys, list(key), "left_semi")
                .select(*rows.columns)
            )
            if rewrite_df.count() != key_count:
                raise ValueError(
                    f"{', '.join(key)} is no key of the rows for {staging_table}"
                )

            log.warning(
                "%s holds %d rows twice, from %s to %s; writing them again",
                staging_table,
                key_count,
                min_key,
                max_key,
            )
            is_duplicate = f"EXISTS (SELECT 1 FROM {duplicates_table} d WHERE {connection.same_key(key, 'd', staging_table)})"
            connection.run(
                f"DELETE FROM {staging_table} WHERE {key_range.condition(connection.quoted(key))} AND {is_duplicate}"
            )
            self._write(rewrite_df, staging_table, "append")
            self._drop(connection, duplicates_table)

    def _apply(
        self, connection: Connection, table: str, statements: Sequence[str]
    ) -> list[int]:
        staging_table = _staged(table)
        row_counts = [0] * len(statements)
        if connection.row(f"SELECT COUNT(*) FROM {staging_table}")[0]:
            row_counts = connection.run(*statements, *_build_version_statements(table))[
                : len(statements)
            ]
        self._drop(connection, staging_table)
        return row_counts

    def _drop(self, connection: Connection, table: str) -> None:
        with self._schema_change():
            connection.run(f"DROP TABLE {table}")

    def _schema_change(self) -> AbstractContextManager:
        return _ddl_lock if self.url.startswith(DERBY_URL) else nullcontext()

    def _connect(self, spark: SparkSession) -> AbstractContextManager[Connection]:
        return Connection.open(spark, self.url, self.options)


def build_swap_statements(url: str, table: str, table_exists: bool) -> list[str]:
    """Build the SQL statements that atomically replace ``table`` with its staging table."""
    staging_table = _staged(table)
    if url.startswith(MYSQL_URLS) and table_exists:
        # MySQL and MariaDB commit implicitly after DDL, but can rename several tables atomically.
        retired_table = f"{table}_retired"
        swap_sql = (
            f"RENAME TABLE {table} TO {retired_table}, {staging_table} TO {table}"
        )
        return [
            f"DROP TABLE IF EXISTS {retired_table}",
            swap_sql,
            f"DROP TABLE {retired_table}",
        ]
    is_derby = url.startswith(DERBY_URL)
    rename_sql = (
        f"RENAME TABLE {staging_table} TO {table}"
        if is_derby
        else f"ALTER TABLE {staging_table} RENAME TO {table}"
    )
    return [f"DROP TABLE {table}", rename_sql] if table_exists else [rename_sql]


def build_index_statement(table: str, quoted_key: str) -> str:
    """Build a ``CREATE UNIQUE INDEX`` statement. The name is random because index names survive table renames."""
    return f"CREATE UNIQUE INDEX key_{uuid.uuid4().hex[:20]} ON {table} ({quoted_key})"


def _build_version_statements(table: str) -> list[str]:
    return [
        f"DELETE FROM {_VERSIONS_TABLE} WHERE table_name = '{table}'",
        f"INSERT INTO {_VERSIONS_TABLE} VALUES ('{table}', '{uuid.uuid4().hex}')",
    ]


def _build_staged_insert(connection: Connection, table: str, key: Sequence[str]) -> str:
    columns_sql = ", ".join(connection.quoted(connection.columns(table)))
    existing_key_query = (
        f"SELECT 1 FROM {table} t WHERE {connection.same_key(key, 't', 's')}"
    )
    return f"INSERT INTO {table} ({columns_sql}) SELECT {columns_sql} FROM {_staged(table)} s WHERE NOT EXISTS ({existing_key_query})"


def _normalize_key(key: TableKey) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)


def _staged(table: str) -> str:
    return f"{plain_name(table)}_staged"
