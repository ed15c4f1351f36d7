"""Fixed-size sketch aggregates that can be merged across tasks and time periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a distinct count with a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because ``hll_sketch_agg`` skips empty strings, which must be counted too.
    """
    return F.expr(
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_REGISTER_BITS})"
    )
