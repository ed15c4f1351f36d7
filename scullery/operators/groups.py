"""Select rows, deduplicate and fill nulls within groups of any size.

A window partitioned by the group key would send all rows of a hot key to one task. These operators
use partial aggregation before the shuffle instead.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scullery.functions.records import all_of, any_of, quoted, row_digest
from scullery.operators.skew import estimate_salt_counts
from scullery.operators.structure import drop_exact_duplicates, filter_without_pushdown
from scullery.session import RECORDS_PER_TASK
from scullery.sources.storage import with_scaled_tasks

# Up to this many partitions, Spark writes shuffle output without sorting it first.
_MAX_BYPASS_MERGE_PARTITIONS = 200
_MAX_SLICES = 8
_BUCKETS_PER_TASK = 20
_FILL_SALTS = 1024


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return keys, ``order_by`` and ``value_cols`` of each key's first row. Keys are null-safe; nulls sort first."""
    first_row = F.min(F.struct(*order_by, *value_cols))
    return df.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return keys, ``order_by`` and ``value_cols`` of each key's last row. Keys are null-safe; nulls sort first."""
    last_row = F.max(F.struct(*order_by, *value_cols))
    return df.groupBy(*keys).agg(last_row.alias("_row")).select(*keys, "_row.*")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits at most
    ``limit`` rows per key.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def distinct_records(
    df: DataFrame,
    position: str,
    keys: Sequence[str],
    digest_cols: Sequence[str] = (),
    bucket_keys: Sequence[str] = (),
    records_per_task: int = RECORDS_PER_TASK,
) -> DataFrame:
    """Apply ``drop_exact_duplicates`` to wide rows without a task holding all of its input files in memory.

    Rows are first repartitioned by ``keys``, a subset of the compared columns, and by a digest that replaces
    ``digest_cols``. Co-locating similar rows also improves shuffle compression.

    The keys are scanned up front to detect skew. Hot keys skip the repartition: their rows are deduplicated
    map-side, in scan tasks small enough to hold them, and the remaining rows are shuffled by content.

    Without ``digest_cols``, a large input is bucketed by ``bucket_keys``, a subset of ``keys`` (all by default).
    These are scanned once more to split buckets so large that a few of them would overload a task.
    """
    row_count = df.count()
    is_large = row_count > records_per_task
    salt_count = estimate_salt_counts(df, keys, records_per_task) if is_large else None
    key_hash = F.xxhash64(*keys)
    if digest_cols:
        df = df.withColumn("_digest", row_digest(digest_cols)).drop(*digest_cols)
        keys = [*keys, "_digest"]
    else:
        bucket = (
            _bucket_hash(
                df, position, bucket_keys or keys, records_per_task // _BUCKETS_PER_TASK
            )
            if is_large
            else F.hash(*keys)
        )
        # Spark drops a constant key from the grouping but not from the partitioning, causing a second shuffle.
        df = df.withColumn("_hash", bucket)
        keys = ["_hash"]
        key_hash = F.xxhash64("_hash")
    non_hot_df = df if salt_count is None else df.filter(salt_count == 1)
    slices = _repartition_in_slices(
        non_hot_df, keys, key_hash, row_count // records_per_task + 1
    )
    parts = [
        drop_exact_duplicates(slice_df, position).drop("_digest", "_hash")
        for slice_df in slices
    ]
    if salt_count is not None:
        hot_df = drop_exact_duplicates(df.filter(salt_count > 1), position).drop(
            "_digest", "_hash"
        )
        parts.append(with_scaled_tasks(hot_df, row_count, "hot-records"))
    return reduce(DataFrame.union, parts)


def _bucket_hash(
    df: DataFrame, position: str, keys: Sequence[str], max_rows: int
) -> Column:
    """Hash ``keys``, or all content columns for keys with over ``max_rows`` rows. Duplicates get the same hash."""
    salt_count = estimate_salt_counts(df, keys, max_rows)
    if salt_count is None:
        return F.hash(*keys)
    content_cols = [quoted(name) for name in df.columns if name != position]
    return F.when(salt_count > 1, F.hash(*content_cols)).otherwise(F.hash(*keys))


def _repartition_in_slices(
    df: DataFrame, keys: Sequence[str], slice_by: Column, num_partitions: int
) -> list[DataFrame]:
    """Split ``df`` into disjoint slices repartitioned by ``keys``, targeting ``num_partitions`` in total.

    A shuffle with many partitions sorts and spills each task's entire input. Scanning the input a few times, with
    a smaller shuffle each, avoids that memory and disk cost. Beyond ``_MAX_SLICES``, one sort-based shuffle is used.
    """
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return [df.repartition(*keys)]
    num_slices = math.ceil(num_partitions / _MAX_BYPASS_MERGE_PARTITIONS)
    if not 1 < num_slices <= _MAX_SLICES:
        return [df.repartition(num_partitions, *keys)]
    slice_id = F.pmod(slice_by, F.lit(num_slices))
    return [
        df.filter(slice_id == i).repartition(
            math.ceil(num_partitions / num_slices), *keys
        )
        for i in range(num_slices)
    ]


def first_non_null(column: str, position: str) -> Column:
    """Return an aggregate expression for the non-null value with the smallest ``position``."""
    return F.min_by(column, F.when(F.isnotnull(column), F.col(position)))


def fill_from_group(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    position: str,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in ``columns`` with the group's first non-null value, which may come from a later row.

    Rows with a null key are neither filled nor used to fill others. Fill values come from
    ``source_df``, which defaults to ``df`` and must include all of its rows.

    Only rows with nulls to fill are shuffled. They are salted by position, and each group's fill
    values are replicated once for every salt those rows use.
    """
    has_key = all_of(map(F.isnotnull, [*keys, position]))
    needs_fill = has_key & any_of(map(F.isnull, columns))
    salt = F.pmod(F.xxhash64(position), F.lit(_FILL_SALTS))
    fill_values = (
        (df if source_df is None else source_df)
        .groupBy(*keys)
        .agg(
            F.struct(
                *(first_non_null(name, position).alias(name) for name in columns)
            ).alias("_patch"),
            F.collect_set(F.when(needs_fill, salt)).alias("_salts"),
        )
        .select(*keys, F.explode("_salts").alias("_salt"), "_patch")
    )
    # Both branches block filter pushdown and read the position column, so they reuse any upstream shuffle.
    filled_df = (
        filter_without_pushdown(df, needs_fill)
        .withColumn("_salt", salt)
        .join(fill_values, [*keys, "_salt"], "left")
        .withColumns({name: F.coalesce(name, f"_patch.{name}") for name in columns})
        .drop("_salt", "_patch")
    )
    return filter_without_pushdown(df, ~needs_fill).unionByName(filled_df)
