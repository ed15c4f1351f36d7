"""Remove every long string that occurs twice, exactly, with many small suffix arrays.

One suffix array of a whole corpus fits no machine, so the text is first dealt out in such a way
that equal windows meet:

1. The *anchor* of a window is its substring of a fixed length with the least hash. Neighbouring
   windows mostly share their anchor, and together form a *piece*. Equal windows have the same
   anchor at the same offset.
2. Equal pieces are represented by one of them, so copies never pile up. A piece that has its anchor
   to itself cannot match another, and its bytes stay where they are.
3. The other pieces are shuffled by anchor. Tasks build a suffix array over them and read the
   repeated windows off the common prefixes of neighbouring suffixes.
4. An anchor with too many pieces for one task has them cut again, around longer anchors. Once
   anchors are whole windows no two different pieces share one, so this ends, and loses nothing.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scullery.llm.frames import select_document_bytes, settle
from scullery.llm.ragged import (
    Ragged,
    factorize_keys,
    hash_ranges,
    merge_ranges,
    concat_ranges,
    counts_to_offsets,
)
from scullery.llm.spans import (
    split_batches_by_size,
    remove_spans,
    to_span_columns,
    sort_partitions_by_id,
)
from scullery.llm.suffix_array import build_suffix_array

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "start", "end"]
_SPAN_SCHEMA = "doc_id long, text_hash long, start int, end int, origin int"
_PIECE_SCHEMA = f"{_SPAN_SCHEMA}, lead int, anchor long, digest long, copied boolean"

_SEGMENT_WINDOWS = 2**20
_PART_BYTES = 4 * 2**20
_SCAN_BYTES = 2**16
_ARRAY_BYTES = 2**20


def drop_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    stride: int = 32,
    max_pieces: int = 2000,
    output: str = "deduplicated",
) -> DataFrame:
    """Add the struct ``output``: the byte ranges ``removed`` from each text, and the bytes that are ``kept``.

    A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else, in any
    document or the same one, overlapping or not. All occurrences go, the first too. Matches never
    cross documents, and a cut may fall inside a character.

    A suffix array holds every ``stride``-th suffix, counted from the anchors, and one task gets at
    most ``max_pieces`` pieces of an anchor. Neither changes the result.

    A null text is empty, and a very long one is searched whole. Every row is a document, so a repeated
    row is a copy; ids may be null or reused. An empty table stays empty, and of the other columns only
    one named ``output`` is replaced.

    ``docs`` is read three times, so store it first if it is costly to compute.
    """
    if not 1 <= stride <= length or max_pieces < 1:
        raise ValueError("need 1 <= stride <= length and max_pieces >= 1")
    texts, found = _split_into_segments(docs, length), []
    for anchor_length in _iter_anchor_lengths(length):
        pieces = settle(_mark_duplicate_pieces(texts, length, anchor_length), "pieces")
        contested = settle(
            _with_bytes(_filter_shared_anchors(pieces), texts), "contested"
        )
        is_crowded = (F.col("rivals") > max_pieces) & F.lit(anchor_length < length)
        by_anchor = (
            contested.where(~is_crowded)
            .drop("rivals")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        found += [
            pieces.where("copied"),
            by_anchor.mapInArrow(
                partial(_find_repeated_spans, length, stride), _SPAN_SCHEMA
            ),
        ]
        texts = contested.where(is_crowded).select(
            *_DOCUMENT_KEY_COLUMNS, "origin", "bytes"
        )
        if texts.isEmpty():
            break
    spans = (
        some.selectExpr(
            *_DOCUMENT_KEY_COLUMNS, "origin + start AS start", "origin + end AS end"
        )
        for some in found
    )
    return remove_spans(docs, reduce(DataFrame.union, spans), output)


def _split_into_segments(docs: DataFrame, length: int) -> DataFrame:
    """The texts in stretches of bounded size from an ``origin``, overlapping so that each window lies in just one."""
    last_window = F.greatest(F.length("bytes") - length, F.lit(0))
    origins = F.sequence(F.lit(0), last_window, F.lit(_SEGMENT_WINDOWS))
    stretch = F.expr(f"substring(bytes, origin + 1, {_SEGMENT_WINDOWS + length - 1})")
    return (
        select_document_bytes(docs)
        .withColumn("origin", F.explode(origins))
        .withColumn("bytes", stretch)
    )


def _iter_anchor_lengths(length: int) -> Iterator[int]:
    """From a quarter of a window up to all of it, leaving an eighth of the slack each time."""
    slack = length * 3 // 4
    while slack:
        yield length - slack
        slack //= 8
    yield length


def _mark_duplicate_pieces(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """All pieces, marked ``copied`` if there is an equal one. Of equal pieces only one keeps its ``anchor``."""
    pieces = deduplicate_pieces_locally(texts, length, anchor_length)
    # Pieces that their own task found to be copies have no digest. They pass through, spread by their place.
    pieces = pieces.withColumn(
        "digest", F.coalesce("digest", F.xxhash64(*_SPAN_COLUMNS))
    )
    equals = Window.partitionBy("digest", "anchor").orderBy(
        *_DOCUMENT_KEY_COLUMNS, "origin", "start"
    )
    follows = F.lag("start").over(equals).isNotNull()
    precedes = F.lead("start").over(equals).isNotNull()
    marks = {
        "copied": F.col("copied") | follows | precedes,
        "anchor": F.when(~follows, F.col("anchor")),
    }
    return pieces.withColumns(marks).drop("digest")


def _filter_shared_anchors(pieces: DataFrame) -> DataFrame:
    """The distinct pieces whose anchor has several, with their number as ``rivals``."""
    anchored = pieces.where("anchor IS NOT NULL")
    shared = (
        anchored.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    )
    # Joining two stored tables leaves adaptive execution free to split a hot anchor.
    return anchored.join(settle(shared, "anchors").hint("shuffle_hash"), "anchor")


def _with_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """The pieces with their ``bytes``, and their ``origin`` in the document."""
    # As text, the key has one type on both sides, so the window can reuse the join's shuffle.
    source = F.struct(*_DOCUMENT_KEY_COLUMNS, "origin").cast("string").alias("source")
    cut = F.struct("start", "end", "lead", "anchor", "rivals")
    wanted = pieces.groupBy(source).agg(F.collect_list(cut).alias("cuts"))
    # A repeated row must supply its pieces once.
    first_copy = (
        F.row_number().over(Window.partitionBy("source").orderBy(F.lit(0))) == 1
    )
    return (
        texts.select(source, "*")
        .join(wanted.hint("shuffle_hash"), "source")
        .withColumn("is_first", first_copy)
        .where("is_first")
        # Mentioning the bytes here makes generated code fetch them once per text, not once per piece.
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "origin",
            "bytes",
            F.inline(F.when(F.length("bytes") > 0, F.col("cuts"))),
        )
        .selectExpr(
            *_DOCUMENT_KEY_COLUMNS,
            "origin + start AS origin",
            "substring(bytes, start + 1, end - start) AS bytes",
            "lead",
            "anchor",
            "rivals",
        )
    )


def deduplicate_pieces_locally(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Per part of a task's input, one of each kind of piece, and without anchor or digest the runs of the others."""
    return sort_partitions_by_id(texts, "origin").mapInArrow(
        partial(_pieces, length, anchor_length), _PIECE_SCHEMA
    )


def _pieces(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in split_batches_by_size(batches, _PART_BYTES):
        starts, ends, anchors = find_anchored_pieces(texts, length, anchor_length)
        marks = pd.DataFrame({"lead": (anchors - starts).astype(np.int32)})
        marks["anchor"] = hash_ranges(
            texts.values, anchors, anchors + anchor_length, seed=1
        )
        marks["digest"] = hash_ranges(texts.values, starts, ends)
        marks["copied"] = marks.duplicated(["anchor", "digest"], keep=False)
        again = marks.duplicated(["anchor", "digest"]).to_numpy()
        kinds = {
            name: pa.array(column.to_numpy()[~again]) for name, column in marks.items()
        }
        yield pa.record_batch(
            _to_span_columns_with_origin(batch, texts, starts[~again], ends[~again])
            | kinds
        )

        starts, ends, _ = merge_ranges(
            starts[again], ends[again], texts.row_at(starts[again])
        )
        blanks = {
            name: pa.nulls(len(starts), column.type) for name, column in kinds.items()
        }
        yield pa.record_batch(
            _to_span_columns_with_origin(batch, texts, starts, ends)
            | blanks
            | {"copied": np.ones(len(starts), bool)}
        )


def _to_span_columns_with_origin(
    batch: pa.RecordBatch, texts: Ragged, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    return to_span_columns(batch, texts, starts, ends) | {
        "origin": batch["origin"].take(texts.row_at(starts))
    }


def find_anchored_pieces(
    texts: Ragged, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start, end and anchor position of each run of a text's windows that share their anchor."""
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for base in range(0, len(texts.values) - length + 1, _SCAN_BYTES):
        hashes = _compute_rolling_hashes(
            texts.values[base : base + _SCAN_BYTES + length - 1], anchor_length
        )
        least = _sliding_argmin(hashes, length - anchor_length + 1)
        moves = np.flatnonzero(np.diff(least, prepend=-1))
        changes.append(base + moves)
        anchors.append(base + least[moves])
    anchors, first = np.unique(np.concatenate(anchors), return_index=True)
    changes = np.concatenate(changes)[first]

    starts = np.union1d(changes, texts.offsets[:-1][texts.lengths > 0])
    ends = np.minimum(
        np.append(starts, len(texts.values))[1:] + length - 1,
        texts.offsets[texts.row_at(starts) + 1],
    )
    fits = ends - starts >= length
    return (
        starts[fits],
        ends[fits],
        anchors[np.searchsorted(changes, starts[fits], "right") - 1],
    )


def _compute_rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 32-bit hash of the ``width`` bytes from every position."""
    hashes = (data + np.uint32(1)) * np.uint32(0x9E3779B1)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        mixed = hashes[:-step] * np.uint32(0x85EBCA6B)
        hashes = (mixed ^ (mixed >> 15)) + hashes[step:]
        reach = reach + step
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the least of the ``width`` values from every position."""
    ranked = (values.astype(np.int64) << 31) | np.arange(len(values))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        reach = reach + step
    return ranked & (2**31 - 1)


def _find_repeated_spans(
    length: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_anchor(batches):
        pieces = Ragged.of_bytes(batch["bytes"])
        windows = find_repeated_windows(
            pieces, batch["lead"].to_numpy(), length, stride
        )
        starts, ends, _ = merge_ranges(
            windows, windows + length, pieces.row_at(windows)
        )
        yield pa.record_batch(_to_span_columns_with_origin(batch, pieces, starts, ends))


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup pieces that are sorted by anchor into small batches that split no anchor."""
    held = []
    for batch, _ in split_batches_by_size(batches, _ARRAY_BYTES):
        anchors = batch["anchor"].to_numpy()
        if finished := int(np.searchsorted(anchors, anchors[-1])):
            yield pa.concat_batches([*held, batch.slice(0, finished)])
            held = []
        held.append(batch.slice(finished))
    if held:
        yield pa.concat_batches(held)


def find_repeated_windows(
    pieces: Ragged, leads: np.ndarray, length: int, stride: int
) -> np.ndarray:
    """The starts of the windows that occur twice among pieces whose anchors lie ``leads`` bytes in.

    The pieces are laid on a grid of ``stride`` bytes with their anchors on its lines, so that equal
    windows are cut into equal cells. Each cell is one symbol of the suffix array. A window that starts
    ``shift`` bytes before a line is repeated if, among the neighbours in the array that share the
    rest of it, another is preceded by the same bytes.
    """
    padding = -leads % stride
    cell_counts = -(-(padding + pieces.lengths) // stride)
    placed = stride * counts_to_offsets(cell_counts)[:-1] + padding
    grid = np.zeros(stride * cell_counts.sum(), np.uint8)
    grid[concat_ranges(placed, pieces.lengths)] = pieces.values
    symbols = np.unique(grid.view(f"S{stride}"), return_inverse=True)[1]
    order = build_suffix_array(symbols)
    common = _compute_lcp_array(grid.reshape(-1, stride), symbols, order, length)

    is_close = common > length - stride
    close = np.flatnonzero(is_close | np.roll(is_close, -1))
    lines = stride * order[close]
    common = common[close]
    owners = np.repeat(np.arange(len(pieces)), cell_counts)[order[close]]
    inward = lines - placed[owners]
    last_start = pieces.lengths[owners] - length
    preceding = np.zeros(len(close), np.int64)
    repeated = np.zeros(len(pieces.values), bool)
    for shift in range(stride):
        real = np.flatnonzero((inward >= shift) & (inward - shift <= last_start))
        kinds = factorize_keys(
            np.cumsum(common < length - shift)[real], preceding[real]
        )
        twice = real[np.bincount(kinds)[kinds] > 1]
        repeated[pieces.offsets[owners[twice]] + inward[twice] - shift] = True
        preceding = factorize_keys(preceding, grid[lines - shift - 1])
    return np.flatnonzero(repeated)


def _compute_lcp_array(
    cells: np.ndarray, symbols: np.ndarray, order: np.ndarray, enough: int
) -> np.ndarray:
    """The bytes that each suffix shares with the one before it in the array, counted until ``enough``."""
    stride = cells.shape[1]
    common = np.zeros(len(order), np.int64)
    open_pairs = np.arange(1, len(order))
    for step in range(-(-enough // stride)):
        open_pairs = open_pairs[
            np.maximum(order[open_pairs - 1], order[open_pairs]) + step < len(order)
        ]
        left = order[open_pairs - 1] + step
        right = order[open_pairs] + step
        same = symbols[left] == symbols[right]
        common[open_pairs[~same]] += (cells[left[~same]] != cells[right[~same]]).argmax(
            axis=1
        )
        open_pairs = open_pairs[same]
        common[open_pairs] += stride
    return common
