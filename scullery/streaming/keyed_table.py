"""Merge-on-read upserts on Parquet that write only changed rows rather than the whole table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.operators.groups import last_per_key
from scullery.operators.joins import null_safe_join
from scullery.sources.store import PARTS_PER_GENERATION, Draft, Version


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, using null-safe key equality.

    Each batch appends its changed rows to an internal changelog, and compaction drops superseded rows.
    Readers see a view defined by ``shown``, a query over the latest row per key (the ``newest`` CTE).
    """

    name: str
    keys: Sequence[str]
    shown: str = "SELECT * FROM newest"
    compact_after: int = PARTS_PER_GENERATION

    @property
    def log(self) -> str:
        return f"_{self.name}_log"

    def with_stored(self, version: Version, df: DataFrame) -> DataFrame:
        """Union ``df`` with the latest stored row for each of its keys, ready to be merged and upserted."""
        if self.log not in version.tables:
            return df
        matched_df = null_safe_join(
            version.read(self.log), df.select(*self.keys), self.keys, "left_semi"
        )
        return df.unionByName(self._newest(matched_df).drop("_version"))

    def upsert(self, draft: Draft, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        changes_df = df.withColumn(
            "_version", F.lit(draft.base.number + 1).cast("long")
        )
        draft.append(self.log, changes_df, self._newest, self.compact_after)
        latest_expr = f"max_by(struct({', '.join(df.columns)}), _version) AS latest"
        latest_sql = f"SELECT latest.* FROM (SELECT {latest_expr} FROM {{{self.log}}} GROUP BY {', '.join(self.keys)})"
        draft.define_view(self.name, f"WITH newest AS ({latest_sql}) {self.shown}")

    def _newest(self, changelog_df: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in changelog_df.columns
            if name not in (*self.keys, "_version")
        ]
        return last_per_key(changelog_df, self.keys, ["_version"], value_columns)
