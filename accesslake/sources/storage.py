"""Utilities for directories, small files and shared storage on any Spark-supported file system."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Location:
    """A path on cluster storage, with file system operations that the DataFrame API lacks.

    It wraps Hadoop's FileSystem, so it accepts the same URIs and uses the same credentials as
    Spark's own readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, as in a scan's `_metadata.file_path`."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.draft-{uuid4().hex}"
        )
        temp_file._write(content)
        if not self._fs.rename(temp_file._path, self._path):
            raise OSError(f"could not create {self.path}")

    def overwrite_text(self, text: str) -> None:
        """Overwrite the file in place. This is not atomic: a crash can leave it truncated."""
        self._write(text.encode())

    def _write(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return the location of a uniquely named subdirectory."""
        return OwnFolder(self._spark, f"{self.path}/{prefix}-{uuid4().hex}")


class OwnFolder(Location):
    """A directory owned by the current run. The library only deletes directories of this type."""

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def publish_as(self, target: Location) -> None:
        """Atomically rename the completed directory to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not create {target.path}")


def require_disjoint_paths(
    spark: SparkSession, source_path: str, *output_paths: str
) -> None:
    """Raise `ValueError` if an output path would overwrite the source or another output.

    In overwrite mode, Spark clears the output directory before reading its input, so a job that
    wrote over its own source would delete it and then fail.
    """
    paths = (source_path, *output_paths)
    uris = [Location(spark, path).uri().rstrip("/") + "/" for path in paths]
    for output_idx in range(1, len(paths)):
        for other_idx in range(len(paths)):
            if other_idx != output_idx and uris[other_idx].startswith(uris[output_idx]):
                raise ValueError(
                    f"writing to {paths[output_idx]} would overwrite {paths[other_idx]}"
                )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and survives executor loss.

    It must be configured on a cluster. Only local sessions fall back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="accesslake-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for one run's tables."""
    return f"{get_shared_folder(spark).rstrip('/')}/accesslake/{prefix}-{uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` on the executors and unpersist it on exit.

    Partitions on a lost executor are recomputed. Unlike `checkpoint_dataframe`, this leaves no
    files behind, which matters for jobs that run in every micro-batch.
    """
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
