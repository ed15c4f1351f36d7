"""Helpers for any Spark-accessible file system, and temporary storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scullery.session import is_local, needs_more_tasks, settings, scale_tasks_for

# Each open file buffers one row group, so these limits cap a task's write buffers at 256 MB.
_MAX_OPEN_FILES = 8
_ROW_GROUP_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Location:
    """A file or directory on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Move this path to ``target``. Fails if the target already exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Location):
    """A new, uniquely named directory, deleted on or before application exit. No other location is ever deleted."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, (parent / f"{label}-{uuid.uuid4().hex}").uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


_SCOPED_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("scratch folders")
_FOLDER_BY_DATAFRAME: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """A new folder in the shared space named by ``spark.checkpoint.dir``, for this application.

    Only a local session may leave that unset; it then gets a temporary folder of the machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scullery-"))
        checkpoint_dir = sc.getCheckpointDir()
    temp_dir = TemporaryFolder(Location(spark, checkpoint_dir), label)
    _SCOPED_FOLDERS.get([]).append(temp_dir)
    return temp_dir


def materialize(
    rows: DataFrame, label: str, read_as: StructType | None = None
) -> DataFrame:
    """Write the DataFrame to a temporary Parquet table and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column
    pruning, and Spark chooses join strategies based on the table's actual size.
    """
    temp_dir = scratch_folder(rows.sparkSession, label)
    rows.write.parquet((temp_dir / "rows").uri)
    materialized_df = rows.sparkSession.read.schema(read_as or rows.schema).parquet(
        (temp_dir / "rows").uri
    )
    _FOLDER_BY_DATAFRAME[materialized_df] = temp_dir
    return materialized_df


def with_scaled_tasks(rows: DataFrame, records: int, label: str) -> DataFrame:
    """Scale an aggregation's parallelism to its input record count, keeping task size bounded.

    Task sizes are session settings and cannot be attached to a lazy plan. If the session's parallelism
    is too low, the DataFrame is therefore eagerly materialized to a temporary table.
    """
    if not needs_more_tasks(rows.sparkSession, records):
        return rows
    with scale_tasks_for(rows.sparkSession, records):
        return materialize(rows, label)


def write_partitioned(
    rows: DataFrame, partition_col: str, output_dir: Location, **options: str | int
) -> None:
    """Write the DataFrame as Parquet, partitioned by ``partition_col``.

    By default, each task first sorts all its rows by the partition column, which can spill to disk.
    Concurrent writers skip that sort, falling back to it for the remaining rows once too many files are open.
    """
    with settings(
        rows.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)},
    ):
        writer = rows.write.partitionBy(partition_col).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.options(**options).parquet(output_dir.uri)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. DataFrames derived from them can no longer be read."""
    for table in tables:
        _FOLDER_BY_DATAFRAME.pop(table).discard()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Use only for work that returns no DataFrame."""
    token = _SCOPED_FOLDERS.set(temp_dirs := [])
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.discard()
