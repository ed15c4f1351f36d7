"""The raw layer: uncleaned snapshots stored as Parquet, partitioned by ``load_date``."""

import uuid
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scullery.operators.structure import stack
from scullery.sources.storage import Location, TemporaryFolder, write_partitioned

_FOLDER_PREFIX = "load_date="
_ROW_INDEX_BITS = 36


class EmptySnapshotError(ValueError):
    """Raised when there are no rows to write, so a stale snapshot is not mistaken for the current one."""


class RawLayer:
    """Daily snapshots under one root directory, readable by any tool as a partitioned Parquet table."""

    def __init__(self, spark: SparkSession, root_path: str):
        self.root = Location(spark, root_path)
        self._ready = self.root / "_ready"

    def write(self, df: DataFrame) -> list[str]:
        """Write the snapshots in ``df``, overwriting only their partitions, and return their paths.

        A snapshot is committed once it is fully written and moved under ``_ready``. If the job stops
        before the final move, it is read from there, and the next write completes the swap.
        The previous version is archived under ``_replaced`` as an audit trail of the source data.
        """
        staging_dir = TemporaryFolder(self.root, "_incoming") / "snapshots"
        write_partitioned(df, "load_date", staging_dir)
        partition_names = [
            name for name in staging_dir.names() if name.startswith(_FOLDER_PREFIX)
        ]
        if not partition_names:
            raise EmptySnapshotError(f"no rows to write under {self.root.uri}")
        self._finish_swaps()
        for name in partition_names:
            (staging_dir / name).move_to(self._ready / name)
        self._finish_swaps()
        return [(self.root / name).uri for name in partition_names]

    def dates(self) -> list[date]:
        """Return the snapshot dates in ascending order, using only the partition directory names."""
        names = {*self._ready.names(), *self.root.names()}
        return sorted(
            snapshot_date(name) for name in names if name.startswith(_FOLDER_PREFIX)
        )

    def latest_date(self) -> date:
        """Return the latest snapshot date. Raises ``FileNotFoundError`` if there are no snapshots."""
        dates = self.dates()
        if not dates:
            raise FileNotFoundError(f"{self.root.uri} holds no snapshot")
        return dates[-1]

    def path(self, load_date: date | None = None) -> str:
        """Return the snapshot path for ``load_date``, defaulting to the latest."""
        name = f"{_FOLDER_PREFIX}{load_date or self.latest_date()}"
        return (
            (self._ready if (self._ready / name).exists() else self.root) / name
        ).uri

    def read(self, load_date: date | None = None) -> DataFrame:
        """Read one snapshot, defaulting to the latest, without listing files in other partitions."""
        return read_snapshot(self.root.spark, self.path(load_date))

    def read_all(self) -> DataFrame:
        """Read all snapshots."""
        if self._ready.names():
            return stack(map(self.read, self.dates()))
        return self.root.spark.read.parquet(self.root.uri)

    def _finish_swaps(self) -> None:
        archive_dir = self.root / "_replaced" / uuid.uuid4().hex
        for name in self._ready.names():
            if (self.root / name).exists():
                (self.root / name).move_to(archive_dir / name)
            (self._ready / name).move_to(self.root / name)


def snapshot_date(path: str) -> date:
    """Parse the load date from a snapshot's partition path."""
    return date.fromisoformat(path.rstrip("/").rpartition(_FOLDER_PREFIX)[2])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the snapshot in a ``load_date=`` partition directory.

    Files written by other tools have no ``src_ord``, so it is derived from file name order, then row index.
    """
    df = spark.read.parquet(path)
    if "src_ord" not in df.columns:
        file_names = sorted(uri.rpartition("/")[2] for uri in df.inputFiles())
        file_offsets = pa.table(
            {
                "_file": file_names,
                "_first": [i << _ROW_INDEX_BITS for i in range(len(file_names))],
            }
        )
        indexed_df = df.withColumns(
            {
                "_file": F.col("_metadata.file_name"),
                "src_ord": F.col("_metadata.row_index"),
            }
        )
        indexed_df = indexed_df.join(spark.createDataFrame(file_offsets), "_file")
        df = indexed_df.withColumn("src_ord", F.expr("_first + src_ord")).drop(
            "_file", "_first"
        )
    return df.withColumn(
        "load_date", F.lit(snapshot_date(path).isoformat()).cast("date")
    )


def load_dates(raw_df: DataFrame) -> list[date]:
    """Return the distinct load dates in ascending order. Safe to collect, as there is at most one per day."""
    return sorted(
        row.load_date for row in raw_df.select("load_date").distinct().collect()
    )


def latest_snapshot(raw_df: DataFrame) -> DataFrame:
    """Return the rows for the latest ``load_date``, filtering on a literal to allow predicate pushdown."""
    latest_date = raw_df.agg(F.max("load_date").cast("string")).first()[0]
    return raw_df.filter(F.col("load_date") == F.lit(latest_date).cast("date"))
