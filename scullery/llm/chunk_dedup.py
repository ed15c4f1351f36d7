"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over the bytes, and a chunk ends where its top bits are zero. Because
boundaries depend only on nearby content, an insertion shifts later chunks without changing them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scullery.llm.frames import select_document_bytes
from scullery.llm.ragged import Ragged, hash_ranges, merge_ranges, concat_ranges
from scullery.llm.spans import (
    split_batches_by_size,
    remove_spans,
    to_span_columns,
    sort_partitions_by_id,
)

# One fixed pseudorandom value per byte value. A 16-bit hash depends only on the last 16 bytes.
GEAR_TABLE = hash_ranges(
    np.arange(256, dtype=np.uint8), np.arange(256), np.arange(1, 257)
).astype(np.uint16)
GEAR_BITS = 16

_PART_BYTES = 8 * 2**20
_CHUNK_SCHEMA = "doc_id long, text_hash long, start int, end int, digest long"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings. Chunks average about ``min_size + 2 ** mask_bits`` bytes and are split at ``max_size``."""

    min_size: int = 16
    mask_bits: int = 4
    max_size: int = 128

    def __post_init__(self):
        if not (
            GEAR_BITS <= self.min_size <= self.max_size
            and 0 < self.mask_bits < GEAR_BITS
        ):
            raise ValueError(
                f"need {GEAR_BITS} <= min_size <= max_size and 0 < mask_bits < {GEAR_BITS}"
            )

    def cuts(self, texts: Ragged) -> np.ndarray:
        """Return the batch's chunk start offsets and the final end offset. Never splits a UTF-8 character."""
        is_char_start = (texts.values & 0xC0) != 0x80
        is_candidate = np.zeros(len(texts.values) + 1, bool)
        is_candidate[1:-1] = (
            compute_gear_hashes(texts.values)[:-1] < 2 ** (GEAR_BITS - self.mask_bits)
        ) & is_char_start[1:]
        is_candidate[texts.offsets] = True
        candidates = np.flatnonzero(is_candidate)
        min_ends = np.minimum(
            candidates[:-1] + self.min_size,
            texts.offsets[texts.row_at(candidates[:-1]) + 1],
        )
        next_index = memoryview(np.searchsorted(candidates, min_ends))
        selected = [0]
        index = 0
        last_index = len(candidates) - 1
        while index < last_index:
            selected.append(index := next_index[index])

        content_boundaries = candidates[selected]
        n_subchunks = -(-np.diff(content_boundaries) // self.max_size)
        boundaries = np.repeat(content_boundaries[:-1], n_subchunks) + self.max_size * (
            subchunk_index := concat_ranges(0, n_subchunks)
        )
        for _ in range(3):
            boundaries -= (subchunk_index > 0) & ~is_char_start[boundaries]
        return np.append(boundaries, content_boundaries[-1])


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, vectorized by doubling the window each pass."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def drop_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    min_run: int = 150,
    output: str = "deduplicated",
) -> DataFrame:
    """Add a struct column ``output`` with each text's ``removed`` byte ranges and remaining UTF-8 in ``kept``.

    The first occurrence of each chunk digest is kept, ordered by ``doc_id`` and then position. Later
    occurrences are removed only if they form a run of at least ``min_run`` bytes. This preserves common
    phrases and, if ``min_run`` exceeds the maximum chunk size, a single hash collision removes nothing.

    Null text is treated as empty, and long texts are chunked in full. Null IDs sort last, and the text
    hash breaks ties between IDs. Rows with the same ID and text count as one document and get the same
    result. Empty input gives empty output. An existing ``output`` column is replaced and all other
    columns pass through.

    Only digests and positions are shuffled to find duplicates. Tasks first deduplicate each 8 MB batch
    locally, which limits skew to one row per digest per batch. ``docs`` is read twice, so materialize
    it first if it is expensive to compute.
    """
    chunks = deduplicate_chunks_locally(docs, chunking)
    # Duplicates found locally have a null digest and just pass through. Partition them by position to avoid skew.
    partition_key = F.coalesce("digest", F.xxhash64("doc_id", "text_hash", "start"))
    chunks = chunks.withColumns(
        {"settled": F.isnull("digest"), "digest": partition_key}
    )
    digest_window = Window.partitionBy("digest").orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "start"
    )
    duplicates = chunks.withColumn("nth", F.rank().over(digest_window)).where(
        "settled OR nth > 1"
    )
    return remove_spans(docs, duplicates, output, min_run)


def deduplicate_chunks_locally(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the first chunk per digest in each batch, plus the merged spans of duplicates with a null digest."""
    return sort_partitions_by_id(select_document_bytes(docs)).mapInArrow(
        partial(_chunk_batches, chunking), _CHUNK_SCHEMA
    )


def _chunk_batches(
    chunking: ChunkingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in split_batches_by_size(
        map(_deduplicate_batch, batches), _PART_BYTES
    ):
        boundaries = chunking.cuts(texts)
        starts, ends = boundaries[:-1], boundaries[1:]
        digests = hash_ranges(texts.values, starts, ends)
        is_duplicate = pd.Index(digests).duplicated()
        yield pa.record_batch(
            {
                **to_span_columns(
                    batch, texts, starts[~is_duplicate], ends[~is_duplicate]
                ),
                "digest": digests[~is_duplicate],
            }
        )
        starts, ends, _ = merge_ranges(
            starts[is_duplicate], ends[is_duplicate], texts.row_at(starts[is_duplicate])
        )
        yield pa.record_batch(
            {
                **to_span_columns(batch, texts, starts, ends),
                "digest": pa.nulls(len(starts), pa.int64()),
            }
        )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first row for each ``(doc_id, text_hash)``, preserving row order."""
    keys = pa.table(
        {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "row": np.arange(len(batch)),
        }
    )
    first_rows = keys.group_by(["doc_id", "text_hash"], use_threads=False).aggregate(
        [("row", "min")]
    )
    return batch.take(np.sort(first_rows["row_min"].to_numpy()))
