"""Readers for a data folder that holds one ``<table>.parquet`` per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from scullery.schema import RESPONSE_SCHEMA, WAREHOUSE
from scullery.sources.raw_layer import latest_snapshot
from scullery.sources.storage import scratch_folder
from scullery.sources.store import TableStore

# Map each warehouse table to its stored and staged dataset names in the data folder.
STORED_NAMES = {
    "dim_restaurant": "stored_restaurants",
    "fct_inspection": "stored_inspections",
    "fct_violation": "stored_violations",
    "quarantine": "stored_quarantine",
}
STAGED_NAMES = {
    "dim_restaurant": "staged_restaurants",
    "fct_inspection": "staged_inspections",
    "fct_violation": "staged_violations",
}


class DataFolder:
    """Read-only access to the folder's tables, using explicit schemas where they are fixed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def responses(self) -> DataFrame:
        """The API responses from one extraction run."""
        return self.spark.read.schema(RESPONSE_SCHEMA).parquet(self.path("feed_pages"))

    @property
    def raw(self) -> DataFrame:
        """All raw snapshots."""
        return self.spark.read.parquet(self.path("raw_inspections"))

    @property
    def latest_raw(self) -> DataFrame:
        """The latest raw snapshot."""
        return latest_snapshot(self.raw)

    @property
    def restaurants(self) -> DataFrame:
        return self.stored("dim_restaurant")

    @property
    def inspections(self) -> DataFrame:
        return self.stored("fct_inspection")

    @property
    def violations(self) -> DataFrame:
        return self.stored("fct_violation")

    @property
    def quarantine(self) -> DataFrame:
        return self.stored("quarantine")

    @property
    def staged(self) -> dict[str, DataFrame]:
        """Unvalidated staging tables, keyed by warehouse table name, including ``batch_no`` and ``row_ord``."""
        return {name: self.staged_table(name) for name in STAGED_NAMES}

    def stored(self, table: str) -> DataFrame:
        """Read a warehouse table as of the last load."""
        return self.spark.read.schema(WAREHOUSE[table].schema).parquet(
            self.path(STORED_NAMES[table])
        )

    def staged_table(self, table: str) -> DataFrame:
        """Read the unvalidated staged batches for one warehouse table."""
        return self.spark.read.parquet(self.path(STAGED_NAMES[table]))

    def warehouse_copy(self, *tables: str) -> TableStore:
        """Create a temporary warehouse as a shallow clone of the given stored tables (all by default)."""
        warehouse = TableStore(self.spark, scratch_folder(self.spark, "warehouse").uri)
        draft = warehouse.begin()
        for table in tables or WAREHOUSE:
            draft.adopt(
                table, self.path(STORED_NAMES[table]), self.stored(table).schema
            )
        draft.publish()
        return warehouse
