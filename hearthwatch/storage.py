"""Helpers for cluster file system paths and scratch space in the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Use a custom marker because Spark's _SUCCESS file can be disabled by configuration.
COMPLETE_MARKER = "_COMPLETE"

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_GROUP_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Location:
    """A path on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for processes that do not have Spark's configuration."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_local(self) -> bool:
        return self._file_system.getScheme() == "file"

    def is_complete(self) -> bool:
        """Return whether this directory has a completion marker."""
        return (self / COMPLETE_MARKER).exists()

    def mark_complete(self, content: str = "") -> None:
        self.write_text(COMPLETE_MARKER, content)

    def usage(self) -> tuple[int, int]:
        """Return the file count and total bytes at or below this path or glob pattern."""
        matches = self._file_system.globStatus(self._hadoop_path) or []
        summaries = [
            self._file_system.getContentSummary(match.getPath()) for match in matches
        ]
        return sum(s.getFileCount() for s in summaries), sum(
            s.getLength() for s in summaries
        )

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._hadoop_path, epoch_millis, -1)

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        children = self._file_system.listStatus(self._hadoop_path)
        return sorted(child.getPath().getName() for child in children)

    def rename_to(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically add a small file to this directory by renaming a hidden temporary file."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        temp_file.fill(text)
        temp_file.rename_to(self / name)

    def fill(self, text: str) -> None:
        """Write a small text file at this path, overwriting any existing file."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def repartition_small_scan(df: DataFrame, source: Location) -> DataFrame:
    """Repartition a scan across all cores if its Parquet files have too few row groups to use them.

    The row group count is estimated from file count and size alone. Large scans are unchanged.
    """
    cores = source.spark.sparkContext.defaultParallelism
    num_files, num_bytes = source.usage()
    return (
        df
        if 2 * max(num_files, num_bytes // _ROW_GROUP_BYTES) > cores
        else df.repartition(cores)
    )


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create a scratch directory shared by all executors and deleted on application exit."""
    folder = (
        Location(spark, _get_shared_root(spark))
        / f"hearthwatch-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()._file_system.deleteOnExit(folder._hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path inside a new directory from :func:`create_scratch_folder`."""
    return (create_scratch_folder(spark, "table") / "rows").path


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch space to avoid recomputing it on executor loss."""
    return _written(frame, new_scratch_path(frame.sparkSession))


@contextmanager
def temporary_folder(parent: Location, prefix: str) -> Iterator[Location]:
    """Create a temporary directory in ``parent`` and delete it when the ``with`` block exits."""
    folder = (parent / f"{prefix}-{uuid.uuid4().hex}").make_folder()
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits.

    Shuffle files are removed as soon as their output table is written, so a multi-step job only
    needs disk space for its largest shuffle rather than for all shuffles combined.
    """
    with temporary_folder(
        Location(spark, _get_shared_root(spark)), "hearthwatch-steps"
    ) as folder:

        def materialize_step(frame: DataFrame) -> DataFrame:
            with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
                return _written(frame, (folder / uuid.uuid4().hex).path)

        yield materialize_step


@contextmanager
def persisted(frame: DataFrame) -> Iterator[None]:
    """Lazily persist a DataFrame for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()


@contextmanager
def cached(frame: DataFrame) -> Iterator[int]:
    """Like :func:`persisted`, but cache the DataFrame eagerly and yield its row count."""
    with persisted(frame):
        yield frame.count()


def refresh_file_index(frame: DataFrame) -> None:
    """Refresh a DataFrame's file listing. Streams using it see the update from their next batch."""
    view_name = f"hearthwatch_{uuid.uuid4().hex}"
    frame.createTempView(view_name)
    try:
        frame.sparkSession.catalog.refreshTable(view_name)
    finally:
        frame.sparkSession.catalog.dropTempView(view_name)


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthwatch-"))
    return sc.getCheckpointDir()
