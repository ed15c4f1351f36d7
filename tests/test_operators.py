"""Compare the generic operators with brute-force results on inputs that exercise their complex code paths."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from scullery.operators.changes import ChangeLabels, diff_by_key
from scullery.operators.components import connected_components
from scullery.operators.groups import fill_from_group
from scullery.operators.itemsets import frequent_itemsets
from scullery.operators.joins import null_safe_join, salted_join
from scullery.operators.numbering import number_rows
from scullery.operators.radius import totals_within_radius
from scullery.operators.spelling import find_similar_names
from scullery.operators.timeline import Timeline
from scullery.session import settings
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rng():
    return random.Random(3)


def get_largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rng, how):
    df = make_dataframe(
        spark,
        id=range(300),
        key=rng.choices(["hot", "hot", "warm", "lost", None], k=299) + ["cold"],
    )
    lookup_df = make_dataframe(
        spark, key=["hot", "hot", "warm", "cold", "unused", None], value=range(6)
    )
    joined_df = salted_join(df, lookup_df, ["key"], ["id"], how, rows_per_salt=10)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(4000).selectExpr(
        "id", "id DIV 3990 AS key", "if(id = 7, 'x', NULL) AS name"
    )
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        joined_df = salted_join(
            df, df.groupBy("key").count(), ["key"], ["id"], rows_per_salt=20
        )
        assert get_largest_partition_fraction(joined_df.drop("count")) < 0.25
        filled_df = fill_from_group(df, ["key"], ["name"], "id")
        assert get_largest_partition_fraction(filled_df) < 0.25
        assert filled_df.filter("name = 'x'").count() == 3990
        single_day_timeline = Timeline(
            df.withColumn("day", F.col("key")), "key", "day", "id", rows_per_slice=40
        )
        assert (
            get_largest_partition_fraction(single_day_timeline.with_next(["id"])) < 0.25
        )
        assert (
            get_largest_partition_fraction(
                single_day_timeline.with_run_number(F.isnotnull("name"))
            )
            < 0.25
        )


def test_diff_by_key_avoids_skew_on_duplicate_keys(spark):
    old_df = spark.range(30_002, numPartitions=8).selectExpr(
        "if(id < 2, id, NULL) AS key", "id % 2 AS value"
    )
    new_df = make_dataframe(spark, key=[None, 1, 2], value=[0, None, 5])
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        diff_df = diff_by_key(
            old_df,
            new_df,
            ["key"],
            ["value"],
            ChangeLabels("gone", "added", "changed", "same"),
        )
        assert get_largest_partition_fraction(diff_df) < 0.25
    counts = dict(collect_sorted_rows(diff_df.groupBy("change_type").count()))
    assert counts == {"gone": 1, "added": 1, "changed": 15_001, "same": 15_000}


def test_null_safe_join_matches_nulls(spark):
    left_df = make_dataframe(spark, k=[None, 1], a=[1, 2])
    right_df = make_dataframe(spark, k=[None, 2], b=[3, 4])
    assert collect_sorted_rows(null_safe_join(left_df, right_df, ["k"], "full")) == [
        (None, 1, 3),
        (1, 2, None),
        (2, None, 4),
    ]


@pytest.mark.parametrize("bits", [10, 20, 40, 63])
def test_row_numbers_are_consecutive_for_any_position_distribution(spark, rng, bits):
    positions = list(
        {rng.randrange(-(2**bits), 2**bits) >> rng.randrange(bits) for _ in range(400)}
    )
    positions += [-(2**bits), 2**bits - 1] if bits == 63 else []
    groups = rng.choices("ab", k=len(positions))
    numbered_df = number_rows(
        make_dataframe(spark, group=groups, position=positions),
        "position",
        "id",
        within=["group"],
    )
    expected = [
        (group, position, row_number)
        for group in "ab"
        for row_number, position in enumerate(
            sorted(p for p, g in zip(positions, groups) if g == group), start=1
        )
    ]
    assert collect_sorted_rows(numbered_df, "group", "position", "id") == expected


@pytest.mark.parametrize("rows_per_slice", [1000, 4])
def test_timeline_matches_sequential_scan_per_key(spark, rng, rows_per_slice):
    days = [*range(40), *[7] * 30]
    ids = [*range(150), *range(2**62, 2**62 + 50)]
    events = sorted(
        (rng.choice("aaab"), rng.choice(days), id_, rng.random() < 0.3) for id_ in ids
    )
    events.append(("c", 0, -1, True))
    df = make_dataframe(
        spark,
        **dict(
            zip(["key", "day", "id", "ends"], zip(*rng.sample(events, len(events))))
        ),
    )
    timeline = Timeline(df, "key", "day", "id", rows_per_slice)
    expected_next_ids = {
        a[2]: b[2] if a[0] == b[0] else None
        for a, b in pairwise([*events, (None,) * 4])
    }
    assert (
        dict(collect_sorted_rows(timeline.with_next(["id"]), "id", "next.id"))
        == expected_next_ids
    )
    expected_runs = {
        e[2]: sum(x[3] for x in events[:index] if x[0] == e[0])
        for index, e in enumerate(events)
    }
    assert (
        dict(collect_sorted_rows(timeline.with_run_number(F.col("ends")), "id", "run"))
        == expected_runs
    )


@pytest.mark.parametrize(
    "label", [str, lambda number: 2**62 - number], ids=["text", "integer"]
)
def test_connected_components_handles_chains_and_stars_across_batches(
    spark, rng, label
):
    nodes = [label(number) for number in rng.sample(range(10_000), 900)]
    chain = nodes[:500]
    star = nodes[500:800]
    ring = nodes[800:890]
    isolated = nodes[890:]
    edges = [
        *pairwise(chain),
        *((star[5], leaf) for leaf in star),
        *pairwise([*ring, ring[0], ring[1]]),
    ]
    src, dst = zip(*edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result_df = connected_components(
            make_dataframe(spark, node=nodes),
            make_dataframe(spark, a=src, b=dst),
            edges_per_task=len(src) // 8,
        )
    components = [chain, star, ring, *([node] for node in isolated)]
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize(("max_edits", "crowd"), [(1, 2), (2, 2), (2, 1000), (3, 5)])
def test_find_similar_names_returns_all_pairs_within_edit_distance(
    spark, rng, max_edits, crowd
):
    records = {
        (rng.choice("xxy"), "".join(rng.choices("aab🍜", k=rng.randrange(10))))
        for _ in range(400)
    }
    records |= {
        (
            "z",
            f"{rng.choice(['STALL'] * 30 + ['STAL', 'SMALL'])} {rng.randrange(2000)} BAR",
        )
        for _ in range(150)
    }
    blocking_keys, names = zip(*records)
    result_df = find_similar_names(
        make_dataframe(spark, place=blocking_keys, name=names),
        ["place"],
        "name",
        max_edits,
        crowd,
    )
    distances = [
        (p, a, b, edit_distance(a, b))
        for (p, a), (q, b) in combinations(sorted(records), 2)
        if p == q
    ]
    assert sorted((p, *sorted([a, b]), d) for p, a, b, d in result_df.collect()) == [
        pair for pair in distances if pair[-1] <= max_edits
    ]


@pytest.mark.parametrize(
    ("radius", "y_step", "x_step"), [(500, 1, 1), (1000, 7, 3), (1, 5, 5)]
)
def test_radius_totals_match_brute_force(spark, rng, radius, y_step, x_step):
    random_points = {
        (rng.randrange(-600, 600), rng.randrange(-600, 600)) for _ in range(400)
    }
    points = sorted(
        random_points
        | set(product(range(-4, 5), repeat=2))
        | {(300, 400), (-500, 0), (10**9, -(10**9))}
    )
    weights = [rng.randrange(9) for _ in points]
    y, x = zip(*points)
    totals_df = totals_within_radius(
        make_dataframe(spark, y=y, x=x, weight=weights),
        ["weight"],
        radius,
        y_step,
        x_step,
    )

    def is_within_radius(p, q):
        return ((p[0] - q[0]) * y_step) ** 2 + (
            (p[1] - q[1]) * x_step
        ) ** 2 <= radius**2

    assert collect_sorted_rows(totals_df) == [
        (*p, sum(w for q, w in zip(points, weights) if is_within_radius(p, q)))
        for p in points
    ]


def test_frequent_itemsets_match_brute_force(spark, rng):
    baskets = [
        rng.choices("aaabbccdefgh", k=rng.randrange(1, 9)) for _ in range(99)
    ] + [list("abcdefghijklmnop")]
    keys, items = zip(
        *(
            (basket_id or None, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        )
    )
    result_df = frequent_itemsets(
        make_dataframe(spark, key=keys, item=items),
        ["key"],
        "item",
        4,
        min_baskets=2,
        min_support=0.07,
    )
    counts = Counter(
        c
        for basket in baskets
        for size in range(1, 5)
        for c in combinations(sorted(set(basket)), size)
    )
    expected = [
        (
            list(itemset),
            count,
            count / 100,
            count / 100 / math.prod(counts[(item,)] / 100 for item in itemset),
        )
        for itemset, count in counts.items()
        if count >= 7
    ]
    assert_same_rows(result_df.collect(), expected)
