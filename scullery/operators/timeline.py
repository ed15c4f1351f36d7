"""Skew-resistant window operations over each key's events in date order.

Partitioning by key alone would put a hot key's entire history in a single task. Instead, a first
window covers one slice of a key's history: a day, or part of an oversized day. A second window links
the slices and reads at most two rows from each, so its size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scullery.operators.skew import ROWS_PER_SALT, estimate_salt_counts, max_salts


class Timeline:
    """Events ordered per ``key`` by ``day``, then by the unique integer ``tiebreak``. All three must be non-null."""

    def __init__(
        self,
        events: DataFrame,
        key: str,
        day: str,
        tiebreak: str,
        rows_per_slice: int = ROWS_PER_SALT,
    ):
        self._columns = events.columns
        self._events = _slice_large_days(events, [key, day], tiebreak, rows_per_slice)
        self._stretch = [key, day, "_slice"]
        self._within_stretch = Window.partitionBy(*self._stretch).orderBy(tiebreak)
        self._across_events = Window.partitionBy(key).orderBy(day, tiebreak)
        self._across_stretches = Window.partitionBy(key).orderBy(day, "_slice")

    def with_next(self, columns: Sequence[str]) -> DataFrame:
        """Add ``next``, a struct of the following event's ``columns``; null on a key's last event."""
        next_event = F.lead(F.struct(*columns))
        windowed = self._events.withColumns(
            {
                "next": next_event.over(self._within_stretch),
                "_place": F.row_number().over(self._within_stretch),
            }
        )
        last_in_slice = (
            windowed.filter("_place = 1 OR next IS NULL")
            .withColumn("_beyond", next_event.over(self._across_events))
            .filter("next IS NULL")
            .select(*self._columns, F.expr("_beyond AS next"))
        )
        return (
            windowed.filter("next IS NOT NULL")
            .select(*self._columns, "next")
            .unionByName(last_in_slice)
        )

    def with_run_number(self, is_run_end: Column) -> DataFrame:
        """Add ``run``, the number of the key's earlier events that satisfy ``is_run_end``, which must be non-null.

        Events with the same number form a consecutive run, including the event that ends it.
        """
        flagged = self._events.withColumn("_ends", is_run_end.cast("long"))
        slice_totals = flagged.groupBy(*self._stretch).agg(
            F.sum("_ends").alias("_ends")
        )
        offsets = slice_totals.select(
            *self._stretch,
            _preceding_end_count(self._across_stretches).alias("_earlier")
        )
        return (
            flagged.withColumn("_within", _preceding_end_count(self._within_stretch))
            .join(offsets, self._stretch)
            .select(*self._columns, F.expr("_earlier + _within AS run"))
        )


def _slice_large_days(
    events: DataFrame, day: Sequence[str], tiebreak: str, rows_per_slice: int
) -> DataFrame:
    """Add ``_slice`` to split oversized days. It is non-decreasing in ``tiebreak``, and 0 on all other days."""
    salt_count = estimate_salt_counts(events, day, rows_per_slice)
    if salt_count is None:
        return events.withColumn("_slice", F.lit(0))
    skewed_events = events.filter(salt_count > 1)
    num_slices = min(
        2 + skewed_events.count() // rows_per_slice, max_salts(events.sparkSession)
    )
    discretizer = QuantileDiscretizer(
        numBuckets=num_slices,
        inputCol=tiebreak,
        outputCol="_slice",
        relativeError=0.2 / num_slices,
    )
    sliced = discretizer.fit(skewed_events).transform(events)
    return sliced.withColumn(
        "_slice", F.when(salt_count > 1, F.col("_slice").cast("int")).otherwise(0)
    )


def _preceding_end_count(window: WindowSpec) -> Column:
    return F.sum("_ends").over(window) - F.col("_ends")
