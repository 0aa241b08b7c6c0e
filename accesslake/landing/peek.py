"""List a folder and read individual Parquet files on the executors.

Spark's reader can skip corrupt files, but doesn't report which files it skipped, how much data was
lost, or what columns they have. It also treats storage failures as corruption, and `IP` as `ip`.
"""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem

# Errors Arrow raises for undecodable content. Storage failures are raised as StorageError instead.
_CORRUPTION_ERRORS = (
    OSError,
    pa.ArrowInvalid,
    pa.ArrowNotImplementedError,
    pa.ArrowTypeError,
    UnicodeError,
)


class StorageError(RuntimeError):
    """Raised when a storage read fails. It fails the task so that Spark retries it."""


class _SourceFile(io.RawIOBase):
    """A file wrapper that distinguishes I/O failures from corruption by raising `StorageError`."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def _call(self, operation: Callable, *args: int):
        try:
            return operation(*args)
        except OSError as error:
            raise StorageError(str(error)) from error

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        return self._call(self._file.read, size)

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        return self._call(self._file.seek, position, whence)


def resolve_filesystem(folder_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))


class FolderReader:
    """A per-task reader for the top-level files in a folder."""

    def __init__(self, folder_uri: str) -> None:
        self.file_system, self._folder = resolve_filesystem(folder_uri)

    def listing(self, pattern: str) -> pa.RecordBatch:
        """Return the name, size and modification time (in microseconds) of each matching file."""
        entries = self.file_system.get_file_info(FileSelector(self._folder))
        files = [
            entry
            for entry in entries
            if entry.is_file and fnmatchcase(entry.base_name, pattern)
        ]
        return pa.record_batch(
            {
                "file_path": pa.array(
                    [entry.base_name for entry in files], pa.string()
                ),
                "size_bytes": pa.array([entry.size for entry in files], pa.int64()),
                "modified_at": pa.array(
                    [entry.mtime_ns // 1000 for entry in files], pa.int64()
                ),
            }
        )

    @contextmanager
    def open(self, name: str) -> Iterator[pq.ParquetFile | None]:
        """Yield the opened file, or None if it isn't a complete Parquet file."""
        with self.file_system.open_input_file(f"{self._folder}/{name}") as source:
            file = None
            with suppress(*_CORRUPTION_ERRORS):
                file = pq.ParquetFile(
                    _SourceFile(source), coerce_int96_timestamp_unit="us"
                )
            yield file

    def footer(self, name: str) -> dict:
        """Return a file's row count and columns with Arrow type names, or `{}` if unreadable."""
        with self.open(name) as file:
            if file is None:
                return {}
            columns = [
                {"name": field.name, "type": str(field.type)}
                for field in file.schema_arrow
            ]
            return {"row_count": file.metadata.num_rows, "columns": columns}


def read_row_group(
    file: pq.ParquetFile, row_group: int, schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row group's batches cast to `schema` by exact column name; stop at corruption."""
    present_columns = [name for name in schema.names if name in file.schema_arrow.names]
    with suppress(*_CORRUPTION_ERRORS):
        for batch in file.iter_batches(
            batch_size, [row_group], present_columns, use_threads=False
        ):
            columns = [
                (
                    batch[name].cast(dtype)
                    if name in present_columns
                    else pa.nulls(len(batch), dtype)
                )
                for name, dtype in zip(schema.names, schema.types)
            ]
            yield pa.record_batch(columns, schema)
