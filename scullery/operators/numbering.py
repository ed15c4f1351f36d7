"""Assign consecutive row numbers without a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 13
_FAN_OUT_BITS = 17


def position_range(rows: DataFrame, position: str) -> range:
    """Return the smallest range containing every value of the integer column ``position``."""
    min_position, max_position = rows.agg(F.min(position), F.max(position)).first()
    return range(0) if min_position is None else range(min_position, max_position + 1)


def number_rows(
    rows: DataFrame,
    position: str,
    output_col: str,
    within: Sequence[str] = (),
    positions: range | None = None,
) -> DataFrame:
    """Number rows from 1 in each ``within`` group, ordered by the unique integer column ``position``.

    Rows are ranked within buckets of adjacent positions, then offset by the total size of all
    preceding buckets. Positions are unique, so bucket size is bounded regardless of their
    distribution. The result is independent of partitioning and deterministic across task retries.

    ``positions`` is a range known to contain every position. Passing it avoids an extra scan.
    """
    if positions is None:
        positions = position_range(rows, position)
    first_bucket = positions.start >> _BUCKET_BITS
    bucketed_df = rows.withColumn(
        "_bucket", F.shiftright(position, _BUCKET_BITS) - first_bucket
    )
    keys = [*within, "_bucket"]
    bucket_sizes = bucketed_df.groupBy(*keys).agg(F.count("*").alias("_size"))
    offsets = _bucket_offsets(
        bucket_sizes, within, (positions.stop >> _BUCKET_BITS) - first_bucket
    )
    return (
        bucketed_df.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(position))
        )
        .join(offsets, keys)
        .withColumn(output_col, F.expr("_before + _rank"))
        .drop("_bucket", "_rank", "_before")
    )


def _bucket_offsets(
    bucket_sizes: DataFrame, within: Sequence[str], last_bucket: int
) -> DataFrame:
    """Compute exclusive prefix sums of bucket sizes hierarchically, so every window partition stays small."""
    keys = [*within, "_parent"]
    children = bucket_sizes.withColumn(
        "_parent", F.shiftright("_bucket", _FAN_OUT_BITS)
    )
    offset = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col(
        "_size"
    )
    last_parent = last_bucket >> _FAN_OUT_BITS
    if last_parent:
        parent_sizes = children.groupBy(*keys).sum("_size").toDF(*bucket_sizes.columns)
        parent_offsets = _bucket_offsets(parent_sizes, within, last_parent).toDF(
            *keys, "_base"
        )
        children = children.join(parent_offsets, keys)
        offset = offset + F.col("_base")
    return children.select(*within, "_bucket", offset.alias("_before"))
