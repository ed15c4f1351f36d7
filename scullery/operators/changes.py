"""Compare two versions of a table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.functions.records import row_digest
from scullery.operators.joins import null_safe_join
from scullery.operators.skew import estimate_salt_counts
from scullery.operators.structure import stack
from scullery.sources.storage import materialize


class ChangeLabels(NamedTuple):
    """The ``change_type`` label for each comparison result."""

    only_old: str
    only_new: str
    different: str
    same: str


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    labels: ChangeLabels,
) -> DataFrame:
    """Return one row per key found on either side, with its ``change_type``. Comparisons are null-safe.

    ``value_cols`` are compared and returned as the structs ``old`` and ``new``, which are null where the
    key is missing from that side. All other columns pass through. Keys must be unique in ``new_df``.
    If a key is duplicated in ``old_df``, each of its rows is compared.
    """

    def pack_values(df: DataFrame, struct_col: str) -> DataFrame:
        return df.withColumn(struct_col, F.struct(*value_cols)).drop(*value_cols)

    change_type = (
        F.when(F.isnull("new"), labels.only_old)
        .when(F.isnull("old"), labels.only_new)
        .when(F.equal_null("old", "new"), labels.same)
        .otherwise(labels.different)
    )
    joined_df = _skew_aware_outer_join(
        pack_values(old_df, "old"), pack_values(new_df, "new"), keys
    )
    return joined_df.withColumn("change_type", change_type)


def has_differences(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> bool:
    """Return whether the DataFrames differ on ``columns``, ignoring row order but counting duplicates."""
    if old_df.count() != new_df.count():
        return True
    digest = row_digest(columns).alias("digest")
    signed_df = old_df.select(digest, F.lit(-1).alias("sign")).union(
        new_df.select(digest, F.lit(1))
    )
    return (
        not signed_df.groupBy("digest")
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0")
        .isEmpty()
    )


def _skew_aware_outer_join(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a full outer join without shuffling the hot-key rows of ``old_df``."""
    salt_count = estimate_salt_counts(old_df, keys)
    if salt_count is None:
        return null_safe_join(old_df, new_df, keys, "full")
    new_df = materialize(new_df, "incoming")
    is_hot = salt_count > 1
    old_hot_df = old_df.filter(is_hot)
    new_hot_df = new_df.filter(is_hot)
    parts = [
        null_safe_join(old_df.filter(~is_hot), new_df.filter(~is_hot), keys, "full"),
        # Safe to broadcast: the number of hot keys is bounded, and each has at most one new row.
        null_safe_join(old_hot_df, F.broadcast(new_hot_df), keys, "left"),
        # A hash collision can flag a key as hot even though it has no old rows.
        null_safe_join(
            new_hot_df, old_hot_df.select(*keys).distinct(), keys, "left_anti"
        ),
    ]
    return stack(parts)
