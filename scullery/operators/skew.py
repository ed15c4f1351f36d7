"""Detect hot keys that have too many rows for a single task."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scullery.operators.structure import aggregate

ROWS_PER_SALT = 10_000

_MIN_SALT_LIMIT = 2000
_TRACKED_ITEMS_PER_SALT = 6
_MAX_TRACKED_ITEMS = 1_000_000
_SKETCH_MERGE_TASKS = 64


def max_salts(spark: SparkSession) -> int:
    """Return the salt limit N. A hot key has more than 1/N of a table's rows, roughly one task's worth."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(_MIN_SALT_LIMIT, num_partitions),
        _MAX_TRACKED_ITEMS // _TRACKED_ITEMS_PER_SALT,
    )


def frequent_items(df: DataFrame, top_k: int, tracked: int) -> DataFrame:
    """Return one row with the ``total`` row count and each column's ``top_k`` items with approximate counts.

    Only sketches of ``tracked`` items are shuffled, and they are merged in two levels.
    """
    sketches = {
        name: F.expr(f"approx_top_k_accumulate({name}, {tracked})")
        for name in df.columns
    }
    estimates = {
        name: F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {tracked}), {top_k})"
        )
        for name in sketches
    }
    bucketed = df.withColumn("_merger", F.spark_partition_id() % _SKETCH_MERGE_TASKS)
    partials = aggregate(bucketed, ["_merger"], total=F.count("*"), **sketches)
    return aggregate(
        partials, [F.lit(True).alias("_all")], total=F.sum("total"), **estimates
    ).drop("_all")


def find_hot_keys(
    df: DataFrame, key_hash: Column, rows_per_salt: int = ROWS_PER_SALT
) -> dict[str, int]:
    """Map each hot key's hash, as a string, to its salt count. Returns at most ``max_salts`` keys."""
    salt_limit = max_salts(df.sparkSession)
    key_stats = frequent_items(
        df.select(key_hash.alias("key")),
        salt_limit,
        _TRACKED_ITEMS_PER_SALT * salt_limit,
    )
    total_rows, top_keys = key_stats.first() or (0, [])
    threshold = max(rows_per_salt, total_rows / salt_limit)
    return {
        str(item): math.ceil(count / threshold)
        for item, count in top_keys
        if count > threshold
    }


def salt_count_column(hot_keys: Mapping[str, int], key_hash: Column) -> Column:
    """Look up the salt count for a row's key in the result of ``find_hot_keys``, defaulting to 1."""
    salt_counts = F.from_json(F.lit(json.dumps(hot_keys)), "map<string, bigint>").cast(
        "map<bigint, bigint>"
    )
    return F.coalesce(F.try_element_at(salt_counts, key_hash), F.lit(1))


def estimate_salt_counts(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> Column | None:
    """Return an expression for the salt count of a row's key, or ``None`` if there are no hot keys.

    Scans the key columns once. The expression works on any table that has those columns. Sketch
    error affects only load balancing, never correctness.
    """
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(
        *(F.expr(f"try_cast({key} AS {dtypes[key]})") for key in keys)
    )
    hot_keys = find_hot_keys(df, key_hash, rows_per_salt)
    return salt_count_column(hot_keys, key_hash) if hot_keys else None
