"""File access from Spark tasks through PyArrow filesystems, for cases that Spark's readers do not support.

This module imports nothing from the package and is shipped with the task, so it need not be installed on executors.
Arrow reads credentials from the environment, not from the Hadoop configuration.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StorageReadError(Exception):
    """Raised when a file cannot be fetched. Distinct from ``OSError``, which decompressors raise for corrupt data."""


class RangedFile(io.RawIOBase):
    """A seekable reader for files of any size that fetches only the requested byte ranges."""

    def __init__(self, location: str):
        self._location = location
        self._position = 0
        self._file = None
        with _wrap_storage_errors(location):
            filesystem, path = resolve_filesystem(location)
            self._file = filesystem.open_input_file(path)
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("cannot seek before the start of a file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._size - self._position)
        with _wrap_storage_errors(self._location):
            data = (
                self._file.read_at(num_bytes, self._position) if num_bytes > 0 else b""
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path, which is not percent-encoded."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def is_accessible(location: str) -> bool:
    """Return whether Arrow can access a file or directory that is known to exist."""
    try:
        filesystem, path = resolve_filesystem(location)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def copy_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each ``source`` file to its ``target``. The copy is idempotent, so task retries are safe."""
    for batch in batches:
        for row in batch.to_pylist():
            (source_fs, source), (target_fs, target) = resolve_filesystem(
                row["source"]
            ), resolve_filesystem(row["target"])
            fs.copy_files(
                source,
                target,
                source_filesystem=source_fs,
                destination_filesystem=target_fs,
            )
        yield batch


@contextmanager
def _wrap_storage_errors(location: str) -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as exc:
        raise StorageReadError(f"cannot read {location}: {exc}") from exc
