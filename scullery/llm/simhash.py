"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scullery.functions.records import quoted
from scullery.llm.frames import (
    document_key,
    select_with_document_key,
    settle,
    get_unused_column_name,
    apply_text_udf,
)
from scullery.llm.ragged import Ragged, hash_ranges, concat_ranges
from scullery.llm.words import Words, ascii_lower
from scullery.operators.components import connected_components, min_reachable_nodes

SEED = 42
TILE_SIZE = 256

_FINGERPRINTS_PER_CELL = 1024


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 32_768
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, 64-bit ``fingerprint``, ``group`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` share an edge, and each connected component is a
    group. ``group`` is its minimum fingerprint and ``component_id`` its minimum ``doc_id``.

    Null texts and texts without words get fingerprint 0 and are matched like any other. A text with
    fewer than ``shingle_words`` words is a single shingle, and long texts are not truncated. Tied bit
    votes resolve to 0. Duplicate rows each get a result. Null IDs are grouped but ignored when choosing
    ``component_id``, which is null only if all of the group's IDs are null. Extra columns are ignored,
    and empty input returns no rows.
    """
    fingerprint = apply_text_udf(
        lambda texts: pa.array(compute_fingerprints(texts, shingle_words)), "long"
    )
    members = settle(
        select_with_document_key(docs, fingerprint=fingerprint), "fingerprints"
    )
    nodes = settle(
        members.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("least_id")
        ),
        "nodes",
    )
    components = settle(
        connected_components(nodes, build_hamming_edges(nodes, radius, shard_size)),
        "linked",
    )
    # Both joins use materialized tables so that adaptive query execution (AQE) can split a skewed group.
    component_ids = settle(
        components.groupBy("least_node").agg(F.min("least_id").alias("component_id")),
        "names",
    )
    groups = components.join(component_ids, "least_node").selectExpr(
        "node AS fingerprint", "least_node AS group", "component_id"
    )
    return members.join(groups, "fingerprint").select(
        "doc_id", "text_hash", *groups.columns
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, with nulls sorted last. Ties are broken by the text
    hash, then by a hash of the other columns. Only one copy of a duplicate row is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    key_col = get_unused_column_name(docs, "key")
    rank_col = get_unused_column_name(docs, "nth")
    canonical = groups.groupBy("group").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("best")
    )
    # Casting the join key to string gives both sides the same type, so the window can reuse the join's shuffle.
    canonical_keys = canonical.select(
        F.struct("best.doc_id", "best.text_hash").cast("string").alias(key_col)
    ).hint("shuffle_hash")
    non_text_cols = [quoted(name) for name in docs.columns if name.lower() != "text"]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.to_json(F.struct(*non_text_cols)))
    )
    matched = docs.withColumn(key_col, document_key().cast("string")).join(
        canonical_keys, key_col, "left_semi"
    )
    return (
        matched.withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def compute_fingerprints(texts: Ragged, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its shingle hashes, after ASCII lowercasing."""
    words = Words.of(texts)
    normalized = np.insert(
        ascii_lower(words.spellings.values), words.spellings.offsets[1:], ord(" ")
    )
    offsets = words.spellings.offsets + np.arange(len(words.spellings) + 1)

    n_words = words.starts.lengths
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(words.starts.offsets[:-1], n_shingles)
    hashes = hash_ranges(
        normalized,
        offsets[starts],
        offsets[starts + np.repeat(widths, n_shingles)] - 1,
        SEED,
    )

    shingles = Ragged.of_lengths(hashes, n_shingles)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(32):
        # Count votes for positions ``bit`` and ``bit + 32`` in a single sum.
        votes = shingles.sums((hashes >> bit) & (2**32 + 1))
        low = 2 * (votes & (2**32 - 1)) > n_shingles
        high = 2 * (votes >> 32) > n_shingles
        fingerprints |= (low.astype(np.int64) | high.astype(np.int64) << 32) << bit
    return fingerprints


def build_hamming_edges(nodes: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Build edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges produce the same connected components as linking every pair within ``radius``.
    Such a pair matches on at least one of ``radius + 1`` bit blocks, so each fingerprint is hashed to
    one bucket (``cell``) per block and compared only within buckets. Oversized buckets are split into
    shards of about ``shard_size`` fingerprints, and each pair of shards is processed separately.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63")
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 63, radius + 1))
        for first_bit in range(radius + 1)
    ]
    n_buckets = max(
        1, math.ceil(len(block_masks) * nodes.count() / _FINGERPRINTS_PER_CELL)
    )
    buckets = [
        F.pmod(
            F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)), F.lit(n_buckets)
        )
        for mask in block_masks
    ]
    bucketed = nodes.select(
        "node", F.explode(F.array_distinct(F.array(*buckets))).alias("cell")
    )
    oversized = (
        bucketed.groupBy("cell")
        .agg(F.ceil(F.count("*") / shard_size).alias("shards"))
        .filter("shards > 1")
    )
    return (
        bucketed.join(settle(oversized, "crowded"), "cell", "left")
        .fillna(1, "shards")
        .selectExpr(
            "cell",
            "node",
            "pmod(xxhash64(node), shards) AS shard",
            "explode(sequence(0, shards - 1)) AS other",
        )
        .selectExpr(
            "cell",
            "node",
            "shard",
            "least(shard, other) AS low",
            "greatest(shard, other) AS high",
        )
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda table: _build_spanning_edges(table, radius), "a long, b long"
        )
    )


def _build_spanning_edges(table: pa.Table, radius: int) -> pa.Table:
    """Link each fingerprint to its component's root, within a shard or across a pair of shards."""
    fingerprints = table["node"].to_numpy()
    shards = table["shard"].to_numpy()
    left, right = (
        np.flatnonzero(shards == table[side][0].as_py()) for side in ("low", "high")
    )
    is_same_shard = table["low"][0] == table["high"][0]
    node_ids = np.arange(len(fingerprints))
    roots, edges, n_buffered = node_ids, [], 0
    for rows, columns in find_close_pairs(
        fingerprints[left], None if is_same_shard else fingerprints[right], radius
    ):
        edges.append((left[rows], right[columns]))
        n_buffered += len(rows)
        if n_buffered > 16 * len(fingerprints):
            roots = min_reachable_nodes(
                *np.hstack([(node_ids, roots), *edges]), len(fingerprints)
            )
            edges = []
            n_buffered = 0
    roots = min_reachable_nodes(
        *np.hstack([(node_ids, roots), *edges]), len(fingerprints)
    )
    return pa.table(
        {
            "a": fingerprints[roots != node_ids],
            "b": fingerprints[roots[roots != node_ids]],
        }
    )


def find_close_pairs(
    left: np.ndarray, right: np.ndarray | None, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs within ``radius``, one pair of tiles at a time.

    If ``right`` is None, ``left`` is compared with itself. Fingerprints are sorted by popcount before
    tiling. Flipping a bit changes the popcount by one, so tile pairs whose popcount ranges are more
    than ``radius`` apart are skipped.
    """
    left_tiles = _split_into_tiles(left)
    right_tiles = left_tiles if right is None else _split_into_tiles(right)
    for tile_index, (rows, left_values, left_min, left_max) in enumerate(left_tiles):
        for columns, right_values, right_min, right_max in right_tiles[
            tile_index if right is None else 0 :
        ]:
            if right_min - left_max <= radius and left_min - right_max <= radius:
                matches = np.flatnonzero(
                    np.bitwise_count(left_values[:, None] ^ right_values) <= radius
                )
                yield rows[matches // len(right_values)], columns[
                    matches % len(right_values)
                ]


def _split_into_tiles(
    fingerprints: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray, int, int]]:
    """Sort by popcount and return each tile's indices, fingerprints, and minimum and maximum popcount."""
    unsigned = fingerprints.view(np.uint64)
    popcounts = np.bitwise_count(unsigned)
    order = np.argsort(popcounts, kind="stable")
    tiles = (
        order[start : start + TILE_SIZE] for start in range(0, len(order), TILE_SIZE)
    )
    return [
        (tile, unsigned[tile], int(popcounts[tile[0]]), int(popcounts[tile[-1]]))
        for tile in tiles
    ]
