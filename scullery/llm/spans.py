"""Remove byte ranges from documents."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.llm.frames import join_document_summary, get_unused_column_name
from scullery.llm.ragged import Ragged, make_list_array, merge_ranges, make_struct_array


def remove_spans(
    docs: DataFrame, spans: DataFrame, output: str, min_run: int = 1
) -> DataFrame:
    """Add a struct column ``output`` with each text's ``removed`` byte ranges and ``kept`` bytes.

    ``spans`` has a document's ``doc_id`` and ``text_hash`` with a ``start`` and an exclusive ``end``.
    Overlapping or adjacent spans are merged into runs. Runs shorter than ``min_run`` bytes are not removed.
    """

    def remove_from_batch(column: pa.Array, span_lists: pa.Array) -> pa.Array:
        texts, row_ids = (
            Ragged.of_bytes(column),
            span_lists.value_parent_indices().to_numpy(),
        )
        starts, ends = (
            texts.offsets[row_ids] + field.to_numpy()
            for field in span_lists.flatten().flatten()
        )
        starts, ends, row_ids = merge_ranges(starts, ends, row_ids)
        meets_min_run = ends - starts >= min_run
        starts, ends, row_ids = (
            starts[meets_min_run],
            ends[meets_min_run],
            row_ids[meets_min_run],
        )
        run_lengths = Ragged(
            ends - starts, np.searchsorted(row_ids, np.arange(len(texts) + 1))
        )

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        kept = Ragged.of_lengths(
            texts.values[keep_mask],
            texts.lengths - run_lengths.sums(run_lengths.values),
        )
        removed = make_struct_array(
            start=starts - texts.offsets[row_ids], end=ends - texts.offsets[row_ids]
        )
        return make_struct_array(
            removed=make_list_array(removed, run_lengths.offsets), kept=kept.to_binary()
        )

    spans_col = get_unused_column_name(docs, f"{output}_spans")
    remove_udf = F.arrow_udf(
        remove_from_batch, "removed array<struct<start: long, end: long>>, kept binary"
    ).asNondeterministic()
    docs_with_spans = join_document_summary(
        docs, spans, F.collect_set(F.struct("start", "end")), spans_col
    )
    return docs_with_spans.withColumn(
        output, remove_udf(F.col("text").cast("binary"), spans_col)
    ).drop(spans_col)


def to_span_columns(
    batch: pa.RecordBatch, texts: Ragged, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    """Convert a batch's byte ranges to span columns, with offsets relative to each text."""
    row_ids = texts.row_at(starts)
    return {
        "doc_id": batch["doc_id"].take(row_ids),
        "text_hash": batch["text_hash"].take(row_ids),
        "start": pa.array(starts - texts.offsets[row_ids], pa.int32()),
        "end": pa.array(ends - texts.offsets[row_ids], pa.int32()),
    }


def sort_partitions_by_id(texts: DataFrame, *extra_sort_cols: str) -> DataFrame:
    """Sort each partition by ID, nulls last, so a retried task builds the same chunks regardless of input order."""
    return texts.sortWithinPartitions(
        F.asc_nulls_last("doc_id"), "text_hash", *extra_sort_cols
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Split batches into chunks of about ``target_bytes`` of the ``bytes`` column, yielding each with its texts."""
    for batch in batches:
        row_offset = 0
        for texts in Ragged.of_bytes(batch["bytes"]).parts(target_bytes):
            yield batch.slice(row_offset, len(texts)), texts
            row_offset += len(texts)
