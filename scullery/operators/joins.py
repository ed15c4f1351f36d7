"""Salted joins for skewed keys and null-safe joins for nullable keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.operators.skew import ROWS_PER_SALT, estimate_salt_counts


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    *,
    census: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of ``df`` to spread them across tasks.

    The join keys are scanned once up front, from ``df`` or from ``census``, a cheaper DataFrame with the
    same keys. Hot keys are salted with a hash of ``salt_by``, and only their lookup rows are replicated.
    Adaptive query execution cannot handle this skew when the lookup is an aggregate over the join keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    salt_count = estimate_salt_counts(
        df if census is None else census, keys, rows_per_salt
    )
    if salt_count is None:
        return df.join(lookup_df, list(keys), how)
    salt_col = "_salt"
    while salt_col in map(str.lower, [*df.columns, *lookup_df.columns]):
        salt_col += "_"
    salted_df = df.withColumn(salt_col, F.pmod(F.xxhash64(*salt_by), salt_count))
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join. Each join key column appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())
