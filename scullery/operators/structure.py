"""Reshape tables: column names, nested columns, exact duplicates and long-format metrics."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from scullery.functions.records import quoted, row_digest
from scullery.functions.text import WHITE_SPACE

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def normalize_name(name: str) -> str:
    """Trim and lowercase a name."""
    return name.strip(WHITE_SPACE).lower()


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Trim and lowercase every column name. Raises ``ValueError`` if the normalized names collide."""
    names = [normalize_name(name) for name in rows.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"column names collide once trimmed and lowercased: {collisions}"
        )
    return rows if names == rows.columns else rows.toDF(*names)


def drop_nested_columns(rows: DataFrame) -> DataFrame:
    """Drop every struct, array, map and variant column."""
    return rows.drop(
        *(f.name for f in rows.schema if isinstance(f.dataType, _NESTED_TYPES))
    )


def drop_exact_duplicates(
    rows: DataFrame, order_col: str, discard: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on every column except ``order_col``, keeping the first occurrence.

    Nulls compare equal, and ``copies`` holds the number of occurrences. Duplicates are combined
    map-side before the shuffle, so a record repeated millions of times does not cause skew.

    Columns in ``discard`` are compared too, but omitted from the result. They are shuffled as a
    single SHA-256 digest, which greatly reduces shuffle size for wide rows.
    """
    group_cols = [
        quoted(name)
        for name in rows.columns
        if name != order_col and name not in discard
    ]
    if discard:
        group_cols.append(row_digest(discard).alias("_digest"))
    return aggregate(
        rows, group_cols, **{order_col: F.min(order_col)}, copies=F.count("*")
    ).drop("_digest")


def filter_without_pushdown(rows: DataFrame, condition: Column | str) -> DataFrame:
    """Filter rows while preventing predicate pushdown.

    A filter pushed below a projection re-evaluates the projection's expressions at every reference,
    which is wasteful when they are expensive and nearly all rows pass. ``explode`` acts as a barrier
    because Spark never pushes a filter past the generator that produces its column.
    """
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    return (
        rows.withColumn("_passes", F.explode(F.array(predicate)))
        .filter("_passes")
        .drop("_passes")
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data explicitly, since Spark otherwise sizes tasks by bytes."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        F.inline(F.lit(None).cast(ArrayType(StructType.fromDDL(schema))))
    )


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, such as run metrics, without running Python on the executors."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def aggregate(
    rows: DataFrame, keys: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute one column per named aggregate."""
    return rows.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def aggregate_long(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Aggregate in a single pass to one row per key and measure, with columns ``name_col`` and ``value_col``.

    The unpivot runs after aggregation, so adding measures does not multiply the input rows.
    """
    wide_df = aggregate(rows, keys, **measures)
    return wide_df.unpivot(
        list(keys), [quoted(name) for name in measures], name_col, value_col
    )
