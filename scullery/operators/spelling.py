"""Find all pairs of names within a given edit distance without comparing every pair.

If a name is split into ``k + 1`` segments, ``k`` edits leave at least one segment unchanged and only
slightly shifted (Li et al., "Pass-Join", VLDB 2012). Segments are therefore used as join keys. A
segment shared by many names, such as those of numbered stalls, is not selective, so it is removed
and the remainder is segmented again until no bucket is oversized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.operators.joins import salted_join
from scullery.operators.structure import aggregate, stack
from scullery.sources.storage import materialize

MAX_BUCKET_SIZE = 64


def find_similar_names(
    df: DataFrame,
    blocking_keys: Sequence[str],
    name_col: str,
    max_edits: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each unordered pair of distinct names that share ``blocking_keys`` and are within ``max_edits``.

    The result has the blocking keys, ``name_a``, ``name_b`` and ``distance``. Inputs must not be null.
    ``max_bucket_size`` only controls when a bucket is split further, and never changes the result.
    """
    names = df.select(
        F.struct(*blocking_keys).alias("block"), F.col(name_col).alias("name")
    ).distinct()
    singletons = aggregate(
        names, ["block"], name=F.min("name"), size=F.count("*")
    ).filter("size = 1")
    # Each name is indexed as a target at its own length, and probes for targets up to max_edits shorter.
    probe_roles = ", ".join(
        f"(false, {length_diff})" for length_diff in range(max_edits + 1)
    )
    entries = (
        names.join(singletons, ["block", "name"], "left_anti")
        .selectExpr(
            "*",
            "name AS rest",
            f"inline(array((true, 0), {probe_roles})) AS (is_target, surplus)",
        )
        .filter("surplus <= length(name)")
        .withColumn("bucket", F.expr("xxhash64(block, length(name) - surplus)"))
    )
    final_entries = []
    while True:
        entries = materialize(_bucket_by_segment(entries, max_edits), "pieces")
        bucket_sizes = (
            entries.filter(f"is_target AND length(rest) > {max_edits}")
            .groupBy("bucket")
            .count()
        )
        oversized_buckets = materialize(
            bucket_sizes.filter(f"count > {max_bucket_size}").select("bucket"),
            "crowded",
        )
        final_entries.append(entries.join(oversized_buckets, "bucket", "left_anti"))
        if oversized_buckets.isEmpty():
            return _verify_candidate_pairs(stack(final_entries), max_edits).select(
                "block.*", "name_a", "name_b", "distance"
            )
        entries = _strip_common_affixes(
            entries.join(oversized_buckets, "bucket", "left_semi")
        ).distinct()


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Remove the prefix and suffix common to all strings in a bucket.

    Common affixes do not affect edit distance. Stripping them in one step saves many iterations
    on names that follow a template.
    """

    def common_prefix_length(bounds_col: str) -> str:
        # A prefix shared by the min and max strings is shared by every string that sorts between them.
        return f"array_max(filter(sequence(0, room), n -> left({bounds_col}[0], n) = left({bounds_col}[1], n)))"

    bucket_bounds = aggregate(
        entries,
        ["bucket"],
        room=F.min(F.length("rest")),
        forwards=F.array(F.min("rest"), F.max("rest")),
        backwards=F.array(F.min(F.reverse("rest")), F.max(F.reverse("rest"))),
    )
    affix_lengths = bucket_bounds.selectExpr(
        "bucket",
        f"{common_prefix_length('forwards')} AS head",
        f"least({common_prefix_length('backwards')}, room - head) AS tail",
    )
    stripped = F.expr("substr(rest, head + 1, length(rest) - head - tail)")
    return (
        salted_join(entries, affix_lengths, ["bucket"], ["name"])
        .withColumn("rest", stripped)
        .drop("head", "tail")
    )


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Emit one row per candidate segment, removing it from ``rest`` and hashing it into ``bucket``.

    The unchanged segment can be chosen so that, at index ``i``, it has at most ``i`` edits to its
    left and ``max_edits - i`` to its right. This bounds the shifts that need to be checked.
    """
    num_segments = max_edits + 1
    target_length = "(length(rest) - surplus)"
    max_right_edits = f"({max_edits} - piece)"
    shifts = f"sequence(greatest(-piece, surplus - {max_right_edits}), least(piece, surplus + {max_right_edits}))"
    return (
        entries.selectExpr("*", f"explode(sequence(0, {max_edits})) AS piece")
        .selectExpr("*", f"explode(if(is_target, array(0), {shifts})) AS shift")
        .selectExpr(
            "*",
            f"int({target_length} * piece DIV {num_segments}) + shift AS start",
            f"int({target_length} * (piece + 1) DIV {num_segments}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
        .selectExpr(
            "block",
            "name",
            "left(rest, start) || substr(rest, stop + 1) AS rest",
            "is_target",
            "surplus",
            "xxhash64(bucket, piece, substr(rest, start + 1, stop - start)) AS bucket",
        )
    )


def _verify_candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    targets = entries.filter("is_target").selectExpr(
        "bucket", "block", "name AS name_a"
    )
    probes = entries.filter("NOT is_target").selectExpr(
        "bucket", "block", "name AS name_b", "surplus"
    )
    return (
        probes.join(targets, ["bucket", "block"])
        .filter("surplus > 0 OR name_a < name_b")
        .select(
            "block",
            "name_a",
            "name_b",
            F.levenshtein("name_a", "name_b", max_edits).alias("distance"),
        )
        .filter("distance > 0")
        .distinct()
    )
