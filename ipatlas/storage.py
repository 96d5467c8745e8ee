"""Utilities for the cluster's shared folder, which holds checkpoints and is the default location for job output."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ipatlas.errors import MissingInput

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Readers buffer up to a full row group, so check sizes often to keep row groups small even for very wide rows.
_STORED_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "s3n")

_shared_folder_lock = threading.Lock()
_temporary_paths: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    context = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _shared_folder_lock:
        if context.getCheckpointDir() is None:
            if not configured_folder and not context.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            context.setCheckpointDir(
                configured_folder or tempfile.mkdtemp(prefix="ipatlas-")
            )
    return (configured_folder or context.getCheckpointDir()).rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/ipatlas/{prefix}-{uuid.uuid4().hex}"


def new_working_folder_path(spark: SparkSession, prefix: str) -> str:
    """Like :func:`new_folder_path`, but register the path for cleanup with the active :class:`WorkingData`, if any."""
    folder = new_folder_path(spark, prefix)
    if (tracked_paths := _temporary_paths.get()) is not None:
        tracked_paths.append(folder)
    return folder


class WorkingData:
    """Tracks temporary checkpoints and materialized tables for cleanup. Untracked paths are never deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Track the temporary paths created inside the ``with`` block."""
        token = _temporary_paths.set(self._made)
        try:
            yield
        finally:
            _temporary_paths.reset(token)

    def release(self) -> None:
        """Delete all tracked paths. DataFrames that depend on them must not be used afterwards."""
        while self._made:
            _delete_folder(self._spark, self._made.pop())


@contextmanager
def temporary_storage(spark: SparkSession) -> Iterator[None]:
    """Delete the :class:`WorkingData` created inside the ``with`` block on exit, even if the block fails.

    Intended for jobs that write their results elsewhere.
    """
    working_data = WorkingData(spark)
    try:
        with working_data.collecting():
            yield
    finally:
        working_data.release()


@contextmanager
def cleanup_on_failure(spark: SparkSession, stem: str) -> Iterator[str]:
    """Yield a folder path made of ``stem`` and a random suffix, and delete the folder if the ``with`` block fails."""
    folder = f"{stem}-{uuid.uuid4().hex}"
    try:
        yield folder
    except BaseException:
        _delete_folder(spark, folder)
        raise


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (tracked_paths := _temporary_paths.get()) is not None:
        tracked_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and gives the optimizer size statistics.
    """
    return write_and_reload(rows, new_working_folder_path(rows.sparkSession, prefix))


def write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    """Write the DataFrame as Parquet to a new folder and read it back. The folder is not registered for cleanup."""
    rows.write.options(**_STORED_TABLE_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint_with_stats(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    )
    return checkpoint(observed_df), observation.get


@contextmanager
def temporarily_persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob on any Hadoop file system, or an empty list if the folder is missing."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file. Raises ``MissingInput`` if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        raise MissingInput(f"there is no file {location}")
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_table_version(spark: SparkSession, table_path: str) -> tuple[int, ...]:
    """Return a token that changes when a table's folder gains or loses a file or partition, or Spark commits a write.

    Only the status of the folder (or single file) and its ``_SUCCESS`` marker is checked; no files are listed. Other
    writers must update that marker when they modify files inside a partition, or any file on an object store.
    """
    file_system, path = resolve_hadoop_path(spark, table_path)
    status = file_system.getFileStatus(path)
    marker_path = resolve_hadoop_path(spark, f"{table_path}/_SUCCESS")[1]
    has_marker = status.isDirectory() and file_system.exists(marker_path)
    committed_at = (
        file_system.getFileStatus(marker_path).getModificationTime()
        if has_marker
        else 0
    )
    # Object stores have no real folders and report the current time as a folder's modification time.
    has_reliable_mtime = (
        status.isFile() or file_system.getUri().getScheme() not in _OBJECT_STORE_SCHEMES
    )
    return (
        status.getModificationTime() if has_reliable_mtime else 0,
        status.getLen(),
        committed_at,
    )


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
