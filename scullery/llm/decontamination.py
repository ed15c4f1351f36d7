"""Detect benchmark passages in training text, allowing token substitutions. Uses built-in Spark functions only."""

import json
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.llm.frames import (
    join_document_summary,
    document_key,
    lookup_join,
    settle,
    get_unused_column_name,
)
from scullery.llm.sieve import Sieve

# A token is a run of letters, marks and digits. Kana and ideographs are written without spaces, so each is one token.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed masks, which hash the tokens at ``#`` positions and ignore those at ``-`` positions.

    For any ``substitutions`` changed tokens in a ``window``, at least one mask placement must hash only
    unchanged tokens. Raises ``ValueError`` if the masks could miss an overlap.
    """

    masks: tuple[str, ...] = ("####-##", "###-#--##")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if any(
            set(mask) - set("#-") or mask[0] != "#" or mask[-1] != "#"
            for mask in self.masks
        ):
            raise ValueError("a mask consists of # and -, and starts and ends with #")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {substituted}")

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def needed(self) -> int:
        return self.window - self.substitutions

    @property
    def completions(self) -> list[list[list[int]]]:
        """Match patterns that count as an overlap, grouped by the first mask that fits and relative to its start."""
        patterns = [
            (0, *rest) for rest in combinations(range(1, self.window), self.needed - 1)
        ]
        patterns += [range(size) for size in range(self.shortest, self.needed)]
        patterns_by_mask = [[] for _ in self.masks]
        for pattern in patterns:
            shift, mask_index = next(
                (shift, mask_index)
                for shift in pattern
                for mask_index, offsets in enumerate(self.offsets)
                if all(shift + offset in pattern for offset in offsets)
            )
            patterns_by_mask[mask_index].append([offset - shift for offset in pattern])
        return patterns_by_mask


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    output: str = "overlaps",
    max_places: int = 100,
) -> DataFrame:
    """Add ``output``, a sorted array of each document's overlaps with ``benchmark`` (``item_id``, ``text``).

    Texts are compared as lowercase tokens, ignoring case, punctuation and whitespace. With the default
    seeds, an overlap is an alignment in which at least 11 of 13 consecutive tokens match. Items under
    11 tokens must match in full, and items shorter than every mask are too short to indicate
    contamination and never match. Each overlap has an ``item_id``, the document token range
    [``start``, ``end``) spanned by the matching windows, and the number of matching tokens in ``equal``.

    Both sides are joined on the seeds at every position, and each hit is verified against the
    surrounding tokens, so no overlap is missed and hash collisions cause no false positives.
    Bounded-size membership filters (``Sieve``) prune unmatched seeds and documents before the shuffles.

    A hot seed, one that occurs more than ``max_places`` times in the benchmark (such as a common
    question prefix), is extended to cover more tokens before the join. A document then fans out to many
    items only if it actually overlaps them. The limit affects performance, never the result.

    Null or empty text on either side has no overlaps, and an empty benchmark matches nothing. Items with
    identical tokens are deduplicated to their minimum ID, which may be null. Each row is evaluated on
    its full text, regardless of length or of null or duplicate IDs. Empty input gives empty output. An
    existing ``output`` column is replaced and all other columns pass through.
    """
    items = settle(_deduplicate_items(benchmark, seeds), "benchmark")
    n_tokens, n_bytes = items.agg(
        F.sum(F.size("tokens")), F.sum(F.octet_length(F.array_join("tokens", "")))
    ).first()
    n_seeds = len(seeds.masks) * (n_tokens or 0)
    item_bytes = 24 * (n_tokens or 0) + (n_bytes or 0)

    alignments = settle(
        _find_alignments(docs, items, seeds, n_seeds, max_places), "alignments"
    )
    candidates = lookup_join(
        alignments, items, "item", lookup_bytes=item_bytes, spread_by=["key"]
    )

    item_start = F.greatest(
        F.col("first_hit") - seeds.window, -F.col("shift"), F.lit(0)
    )
    candidate = F.struct(
        "item_id",
        (item_start + F.col("shift")).alias("start"),
        F.slice(
            "tokens", item_start + 1, F.col("last_hit") + seeds.window - item_start
        ).alias("expected"),
        F.least(F.size("tokens"), F.lit(seeds.needed)).alias("needed"),
    )
    candidates_col = get_unused_column_name(docs, f"{output}_candidates")
    doc_candidates = candidates.select("key.*", candidate.alias("found"))
    hit_filter = Sieve.of(alignments, F.col("key"), alignments.count())
    docs_to_verify = join_document_summary(
        hit_filter.passing(docs, document_key()),
        doc_candidates,
        F.collect_list("found"),
        candidates_col,
    )
    unmatched_docs = hit_filter.stopped(docs, document_key()).withColumn(
        candidates_col, F.lit(None)
    )
    return (
        docs_to_verify.union(unmatched_docs)
        .withColumn(output, _verify_candidates(F.col(candidates_col), seeds.window))
        .drop(candidates_col)
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)


def _deduplicate_items(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    return (
        benchmark.groupBy(_tokenize().alias("tokens"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(F.size("tokens") >= seeds.shortest)
        .withColumn("item", F.xxhash64("tokens"))
    )


def _find_alignments(
    docs: DataFrame, items: DataFrame, seeds: SpacedSeeds, n_seeds: int, max_places: int
) -> DataFrame:
    """Return each ``shift`` at which a document and an item share seeds, with the first and last hit in the item."""
    item_seeds = _extract_seeds(items.select("item", "tokens"), seeds)
    doc_seeds = _extract_seeds(
        docs.select(document_key().alias("key"), _tokenize().alias("tokens")), seeds
    )
    doc_seeds = Sieve.of(item_seeds, F.col("seed"), n_seeds).passing(
        doc_seeds, F.col("seed")
    )
    hot_seed_filter = _crowded(item_seeds, "seed", max_places)
    if not hot_seed_filter.blocks.isEmpty():
        item_seeds, doc_seeds = _split_hot_seeds(
            item_seeds, doc_seeds, seeds, hot_seed_filter, max_places
        )
        n_seeds = item_seeds.count()

    candidate_seeds = settle(doc_seeds.select("key", "position", "seed"), "seeds")
    seed_index = item_seeds.select(
        "seed", "item", F.col("position").alias("item_position")
    )
    hits = lookup_join(
        candidate_seeds,
        seed_index,
        "seed",
        lookup_bytes=64 * n_seeds,
        spread_by=["key", "position"],
    )
    return hits.groupBy(
        "key", "item", F.expr("position - item_position").alias("shift")
    ).agg(
        F.min("item_position").alias("first_hit"),
        F.max("item_position").alias("last_hit"),
    )


def _extract_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Emit a ``seed`` hash for every ``position`` in ``tokens`` and every ``mask`` that fits there."""
    position = F.col("position")
    n_tokens = F.size("tokens")
    positions = F.sequence(F.lit(0), F.greatest(n_tokens - seeds.shortest, F.lit(0)))
    hashes = [
        F.when(
            position + offsets[-1] < n_tokens,
            F.xxhash64(
                F.lit(mask_index),
                *(F.get("tokens", position + offset) for offset in offsets),
            ),
        )
        for mask_index, offsets in enumerate(seeds.offsets)
    ]
    exploded = texts.withColumn("position", F.explode(positions))
    return exploded.select(
        "*", F.posexplode(F.array(*hashes)).alias("mask", "seed")
    ).filter("seed IS NOT NULL")


def _crowded(places: DataFrame, key: str, max_places: int) -> Sieve:
    """Build a membership filter of the hot keys, which occur more than ``max_places`` times."""
    hot_keys = settle(
        places.groupBy(key).count().filter(F.col("count") > max_places), "crowded"
    )
    return Sieve.of(hot_keys, F.col(key), hot_keys.count())


def _split_hot_seeds(
    item_seeds: DataFrame,
    doc_seeds: DataFrame,
    seeds: SpacedSeeds,
    hot_seed_filter: Sieve,
    max_places: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the item and document seeds, with each hot seed replaced by its extensions.

    An extension that is still hot is a passage shared by many items. It reverts to the original seed,
    so a document containing the passage joins each item once per seed rather than once per extension.
    Filter false positives affect both sides equally, so no hits are lost.
    """
    is_full_match = F.col("weight") == F.least("reach", F.lit(seeds.needed))
    item_extensions = settle(
        _extend_hot_seeds(item_seeds, seeds, hot_seed_filter).filter(
            F.isnull("weight") | is_full_match
        ),
        "completions",
    )
    hot_extension_filter = _crowded(item_extensions, "completion", max_places)

    def replace_seeds(extensions: DataFrame, id_col: str) -> DataFrame:
        flagged = hot_extension_filter.marked(
            extensions, F.col("completion"), "is_shared"
        )
        return flagged.selectExpr(
            id_col, "position", "if(is_shared, seed, completion) AS seed"
        )

    item_seeds = settle(replace_seeds(item_extensions, "item").distinct(), "item_seeds")
    item_seed_filter = Sieve.of(item_seeds, F.col("seed"), item_seeds.count())
    return (
        item_seeds,
        item_seed_filter.passing(
            replace_seeds(_extend_hot_seeds(doc_seeds, seeds, hot_seed_filter), "key"),
            F.col("seed"),
        ).distinct(),
    )


def _extend_hot_seeds(
    places: DataFrame, seeds: SpacedSeeds, hot_seed_filter: Sieve
) -> DataFrame:
    """Emit each extension of a hot seed as ``completion``, a hash of ``weight`` of the ``reach`` surrounding tokens.

    For all other seeds, ``completion`` is the seed itself and ``weight`` is null.
    """
    seed_start = F.least("position", F.lit(seeds.window))
    context_tokens = F.slice(
        "tokens", F.col("position") - seed_start + 1, 2 * seeds.window
    )
    patterns = F.from_json(
        F.lit(json.dumps(seeds.completions)), "array<array<array<int>>>"
    )
    offsets = F.col("offsets")
    is_hot = F.col("is_crowded")
    in_bounds = (seed_start + F.array_min(offsets) >= 0) & (
        seed_start + F.array_max(offsets) < F.array_size("tokens")
    )
    extended_seed = F.xxhash64(
        offsets,
        F.transform(offsets, lambda offset: F.get("tokens", seed_start + offset)),
    )
    return (
        hot_seed_filter.marked(places, F.col("seed"), "is_crowded")
        .withColumn("tokens", F.when(is_hot, context_tokens))
        .withColumn("offsets", F.explode_outer(F.when(is_hot, F.get(patterns, "mask"))))
        .filter(~is_hot | in_bounds)
        .withColumn(
            "completion", F.when(is_hot, extended_seed).otherwise(F.col("seed"))
        )
        .withColumns({"weight": F.array_size(offsets), "reach": F.array_size("tokens")})
        .drop("tokens", "mask", "offsets", "is_crowded")
    )


def _verify_candidates(candidates: Column, window: int) -> Column:
    """Return the overlaps verified against ``text``, which is tokenized once and only if it has candidates."""
    tokenized = F.array(F.when(candidates.isNotNull(), _tokenize()))
    overlaps = F.transform(
        tokenized,
        lambda tokens: F.transform(
            candidates, lambda candidate: _compute_overlap(tokens, candidate, window)
        ),
    )
    return F.coalesce(F.sort_array(F.array_compact(overlaps[0])), F.array())


def _compute_overlap(tokens: Column, candidate: Column, window: int) -> Column:
    """Return the overlap for one alignment, or null if no window has enough matching tokens."""
    start = candidate["start"]
    lookahead = candidate["needed"] - 1
    match_positions = F.transform(
        candidate["expected"],
        lambda token, offset: F.when(
            F.get(tokens, start + offset) == token, start + offset
        ),
    )

    def build_overlap(matches: Column) -> Column:
        window_starts = F.transform(
            matches,
            lambda position, i: F.when(
                F.get(matches, i + lookahead) - position < window, i
            ),
        )
        first = F.array_min(window_starts)
        last = F.array_max(window_starts) + lookahead
        overlap = F.struct(
            candidate["item_id"].alias("item_id"),
            F.get(matches, first).alias("start"),
            (F.get(matches, last) + 1).alias("end"),
            (last - first + 1).alias("equal"),
        )
        return F.when(first.isNotNull(), overlap)

    return F.transform(F.array(F.array_compact(match_positions)), build_overlap)[0]
