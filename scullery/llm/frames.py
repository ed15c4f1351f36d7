"""Shared DataFrame utilities for the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scullery.llm.ragged import Ragged
from scullery.operators.joins import salted_join
from scullery.session import settings
from scullery.sources.storage import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

# Bytes of text a Python worker processes per chunk. A larger document is processed whole.
PART_BYTES = 2**20


def get_unused_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def document_key() -> Column:
    """Return a composite key that handles null or reused ids. Rows with the same id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_with_document_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select each document's ``doc_id`` and ``text_hash`` along with the given columns."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return docs.select(document_key().alias("key"), *aliased_columns).select(
        "key.*", *columns
    )


def select_document_bytes(docs: DataFrame) -> DataFrame:
    """Select each document's ``doc_id``, ``text_hash`` and UTF-8 ``bytes``."""
    return select_with_document_key(docs, bytes=F.col("text").cast("binary"))


def join_document_summary(
    docs: DataFrame, findings: DataFrame, agg_expr: Column, name: str
) -> DataFrame:
    """Left join a per-document aggregate of ``findings``, null if there are none. No row is dropped or duplicated."""
    key = get_unused_column_name(docs, f"{name}_key")
    summary_df = findings.groupBy(F.struct("doc_id", "text_hash").alias(key)).agg(
        agg_expr.alias(name)
    )
    return (
        docs.withColumn(key, document_key())
        .join(summary_df.hint("shuffle_hash"), key, "left")
        .drop(key)
    )


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame in the shared scratch directory and clean up its upstream shuffle files."""
    with settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, label)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    lookup_bytes: int,
    spread_by: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, otherwise a shuffle join with hot keys salted."""
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, [key], spread_by, how, census=census)


def apply_text_udf(func: Callable[[Ragged], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the UTF-8 bytes of ``text`` in size-limited chunks. Nulls are treated as empty text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in Ragged.of_bytes(texts).parts(PART_BYTES)]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        F.col("text").cast("binary")
    )


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``build`` once per Python worker. The cache is a broadcast, which outlives tasks."""
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> T:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_build


def bounded_sample(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample up to ``limit`` rows by lowest key hash, deterministically across partitionings and retries."""
    key_hash = F.shiftrightunsigned(F.xxhash64(*keys), 1)
    # Pre-filter so that each task does not have to emit its own top ``limit`` rows.
    candidates_df = rows.filter(
        key_hash / 2.0**63 <= (1.1 * limit + 100) / max(1, rows.count())
    )
    return candidates_df.orderBy(key_hash).limit(limit)
