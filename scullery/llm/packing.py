"""Pack tokenized documents into training sequences of several context sizes, in load-balanced steps."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.llm.frames import select_document_bytes, cache_per_worker
from scullery.llm.ragged import (
    Ragged,
    make_list_array,
    concat_ranges,
    counts_to_offsets,
    make_struct_array,
)
from scullery.llm.spans import split_batches_by_size
from scullery.llm.vocabulary import Vocabulary, resolve_vocabulary_path

_PART_BYTES = 4 * 2**20
_ROW_BYTES = 32
_SEQUENCE_SCHEMA = """sequence_id long, context int, step_id long, rank int, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""

# A contiguous token span of a document: (row index, start offset, length).
Piece = tuple[int, int, int]


@dataclass(frozen=True)
class ContextTiers:
    """The context sizes and the number of data-parallel ``ranks``.

    In each training step, every rank receives sequences of a single context size whose total token
    count equals the longest context.
    """

    contexts: tuple[int, ...] = (512, 1024, 2048, 4096)
    ranks: int = 8

    def __post_init__(self):
        if self.ranks < 1 or any(
            context < 1 or self.longest % context for context in self.contexts
        ):
            raise ValueError(
                "there must be a rank, and each context size must divide the longest"
            )

    @property
    def longest(self) -> int:
        return max(self.contexts)

    def route(self, length: int) -> int:
        """Return the smallest context size that fits ``length`` tokens."""
        return min(context for context in self.contexts if context >= length)

    def per_step(self, context: int) -> int:
        return self.ranks * self.longest // context


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    eos_id: int,
    tiers: ContextTiers = ContextTiers(),
    pool_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return one row per training sequence, with ``token_ids`` encoded as little-endian 32-bit integers.

    Each document is tokenized and terminated with ``eos_id``. Every token belongs to exactly one entry
    in ``pieces``, which records the ``doc_id``, its token count ``doc_tokens``, the ``start`` and ``length``
    within the document, and the ``offset`` in the sequence. Each sequence has a ``context`` size and is
    assigned a ``step_id`` and a ``rank``. Sequence and step ids are unique but not consecutive.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which mixes sources and
    spreads out duplicates. This is the only shuffle, and the result is independent of input partitioning.
    Every sequence except the last in its pool fills its context exactly.

    Null or empty text produces only ``eos_id``. Very long text is split into full contexts plus a
    remainder. Duplicate rows are each packed, null ids stay null, and the text hash breaks ties between
    equal ids. Extra columns are ignored, and empty input produces no sequences.
    """
    total_bytes = (
        docs.agg(
            F.sum(
                F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
            )
        ).first()[0]
        or 1
    )
    n_pools = math.ceil(total_bytes / pool_bytes)
    pool_expr = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_pools))
    path = resolve_vocabulary_path(vocabulary)
    get_vocabulary = cache_per_worker(docs.sparkSession, lambda: Vocabulary(path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for pool_id, doc_ids, tokens in _tokenize_pools(
            batches, get_vocabulary, eos_id, 4 * pool_bytes
        ):
            next_id = max(next_id, pool_id << 32)
            sequences = _build_sequence_batch(doc_ids, tokens, tiers, next_id)
            next_id += len(sequences)
            yield sequences

    # Pools are similar in size, so round-robin assignment balances tasks better than hash partitioning.
    n_partitions = min(
        n_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pooled_df = (
        select_document_bytes(docs)
        .withColumn("pool", pool_expr)
        .repartitionById(n_partitions, (F.col("pool") % n_partitions).cast("int"))
    )
    return pooled_df.sortWithinPartitions("pool", "doc_id", "text_hash").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )


def split_into_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode to one row per piece, with its position, sequence columns, ``token_ids`` slice and checksum."""
    pieces_df = sequences_df.select(
        F.inline("pieces"), "sequence_id", "context", "step_id", "rank", "token_ids"
    )
    piece_tokens = F.expr("substring(token_ids, 4 * offset + 1, 4 * length)")
    return pieces_df.withColumn("token_ids", piece_tokens).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


def plan_sequences(
    lengths: list[int], tiers: ContextTiers
) -> list[tuple[int, list[Piece]]]:
    """Return each sequence's context size and pieces, longest tier first.

    A sequence starts with the longest pending piece, which determines the tier, and its remaining space
    is filled with pieces from shorter tiers. A tier continues until its last step is complete.
    """
    sequences = []
    pending = _PendingPieces(tiers.longest)
    for row, length in enumerate(lengths):
        for start in range(0, length, tiers.longest):
            pending.add((row, start, min(tiers.longest, length - start)))
    while max_length := pending.longest():
        context = tiers.route(max_length)
        for _ in range(tiers.per_step(context)):
            if pieces := pending.fill(context):
                sequences.append((context, pieces))
    return sequences


class _PendingPieces:
    """Pieces that have not been packed yet, bucketed by length."""

    def __init__(self, max_length: int):
        self._pieces: list[list[Piece]] = [[] for _ in range(max_length + 1)]
        self._present = bytearray(max_length + 1)

    def add(self, piece: Piece) -> None:
        self._pieces[piece[2]].append(piece)
        self._present[piece[2]] = True

    def longest(self) -> int:
        """Return the length of the longest pending piece, or 0 if there are none."""
        return max(0, self._present.rfind(True))

    def fill(self, context: int) -> list[Piece]:
        """Pop the pieces for one sequence. A piece is split only if no single piece or pair is an exact fit."""
        pieces, remaining = [], context
        while remaining and (
            length := (self._closing(remaining) if pieces else 0) or self.longest()
        ):
            row, start, _ = self._take(length)
            if length > remaining:
                self.add((row, start + remaining, length - remaining))
            pieces.append((row, start, min(length, remaining)))
            remaining -= min(length, remaining)
        return pieces

    def _closing(self, remaining: int) -> int:
        """Return a length that exactly fills the remaining space, alone or with a shorter piece; 0 if none does.

        Prefers the most evenly sized pair, to save the scarce short pieces for small gaps.
        """
        if self._present[remaining]:
            return remaining
        present = np.frombuffer(self._present, bool, remaining + 1)
        min_length = remaining // 2 + 1
        has_complement = (present & present[::-1])[min_length:]
        return min_length + int(has_complement.argmax()) if has_complement.any() else 0

    def _take(self, length: int) -> Piece:
        self._present[length] = len(self._pieces[length]) > 1
        return self._pieces[length].pop()


def balance_steps(
    contexts: np.ndarray, costs: np.ndarray, tiers: ContextTiers
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each sequence a step and a rank, balancing load to avoid stragglers.

    Each step takes sequences of the same tier and similar cost, and assigns them to ranks in snake order.
    """
    steps = np.empty(len(costs), np.int64)
    ranks = np.empty(len(costs), np.int32)
    first_step = 0
    for context in np.unique(contexts)[::-1]:
        indices = np.flatnonzero(contexts == context)
        indices = indices[np.argsort(-costs[indices], kind="stable")]
        step, position = np.divmod(np.arange(len(indices)), tiers.per_step(context))
        round_index, rank = np.divmod(position, tiers.ranks)
        steps[indices], ranks[indices] = first_step + step, np.where(
            round_index % 2, tiers.ranks - 1 - rank, rank
        )
        first_step += step[-1] + 1
    return steps, ranks


def _tokenize_pools(
    batches: Iterator[pa.RecordBatch],
    get_vocabulary: Callable[[], Vocabulary],
    eos_id: int,
    max_bytes: int,
) -> Iterator[tuple[int, pa.Array, Ragged]]:
    """Yield each pool's id, document ids and tokens. Pools skewed by duplicate rows are split into bounded chunks."""
    for pool in _iter_pools(batches, max_bytes):
        tokens = Ragged.stack(
            [
                get_vocabulary().encode(texts)
                for _, texts in split_batches_by_size([pool], _PART_BYTES)
            ]
        )
        tokens_with_eos = Ragged.of_lengths(
            np.insert(tokens.values, tokens.offsets[1:], eos_id), tokens.lengths + 1
        )
        yield pool["pool"][0].as_py(), pool["doc_id"], tokens_with_eos


def _iter_pools(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    current_pool_id = None
    buffered_bytes = 0
    for batch in batches:
        start = 0
        for row, (pool_id, length) in enumerate(
            zip(batch["pool"].to_pylist(), Ragged.of_bytes(batch["bytes"]).lengths)
        ):
            if buffered_bytes and (
                pool_id != current_pool_id or buffered_bytes >= max_bytes
            ):
                yield pa.concat_batches([*buffer, batch.slice(start, row - start)])
                buffer, start, buffered_bytes = [], row, 0
            current_pool_id = pool_id
            buffered_bytes = buffered_bytes + length + _ROW_BYTES
        buffer.append(batch.slice(start))
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def _build_sequence_batch(
    doc_ids: pa.Array, tokens: Ragged, tiers: ContextTiers, first_id: int
) -> pa.RecordBatch:
    contexts, sequence_pieces = zip(*plan_sequences(tokens.lengths.tolist(), tiers))
    rows, starts, lengths = np.array(
        [piece for pieces in sequence_pieces for piece in pieces]
    ).T.copy()
    pieces = Ragged.of_lengths(
        lengths, np.array([len(pieces) for pieces in sequence_pieces])
    )
    # Attention does not cross piece boundaries, so its cost is quadratic in the piece length.
    steps, ranks = balance_steps(np.array(contexts), pieces.sums(lengths**2), tiers)

    token_offsets = counts_to_offsets(lengths)
    packed = Ragged(
        tokens.values[concat_ranges(tokens.offsets[rows] + starts, lengths)].astype(
            "<u4"
        ),
        token_offsets[pieces.offsets],
    )
    piece_metadata = make_struct_array(
        doc_id=doc_ids.take(rows),
        start=starts,
        length=lengths,
        doc_tokens=tokens.lengths[rows],
        offset=token_offsets[:-1] - packed.offsets[pieces.owners()],
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(pieces)),
            "context": pa.array(contexts, pa.int32()),
            "step_id": first_id + steps,
            "rank": ranks,
            "token_ids": packed.to_binary(),
            "pieces": make_list_array(piece_metadata, pieces.offsets),
        }
    )
