import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from scullery.llm import decontamination, frames, sieve
from scullery.llm.decontamination import SpacedSeeds, find_overlaps
from scullery.llm.queries import benchmark_overlaps, read_table
from tests.llm.corpus import (
    assert_every_row_once,
    collect_checked_rows,
    make_documents,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def make_benchmark(spark, texts):
    return make_documents(spark, texts).selectExpr(
        "doc_id AS item_id", "text", "1 AS tokens"
    )


def brute_force(text, items):
    """Yield overlaps by checking every alignment of each benchmark item against the text."""
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    seen = set()
    for item_id, item in enumerate(items):
        item_tokens = tuple(re.findall(r"[^\W_]+", (item or "").lower()))
        if (
            len(item_tokens) < 7
            or item_tokens in seen
            or set(item_tokens).isdisjoint(tokens)
        ):
            continue
        seen.add(item_tokens)
        min_matches = min(11, len(item_tokens))
        for shift in range(-len(item_tokens), len(tokens)):
            matches = [
                pos
                for pos, token in enumerate(item_tokens, shift)
                if 0 <= pos < len(tokens) and tokens[pos] == token
            ]
            window_starts = [
                i
                for i in range(len(matches) - min_matches + 1)
                if matches[i + min_matches - 1] - matches[i] < 13
            ]
            if window_starts:
                yield item_id, matches[window_starts[0]], matches[
                    window_starts[-1] + min_matches - 1
                ] + 1, window_starts[-1] + min_matches - window_starts[0]


@pytest.mark.parametrize(
    ("broadcast_bytes", "sieve_blocks", "max_places"),
    [
        pytest.param(frames.MAX_BROADCAST_BYTES, sieve.MAX_BLOCKS, 100, id="broadcast"),
        pytest.param(-1, sieve.MAX_BLOCKS, 100, id="shuffled"),
        pytest.param(-1, 1, 100, id="overfull_sieves"),
        pytest.param(
            frames.MAX_BROADCAST_BYTES, sieve.MAX_BLOCKS, 1, id="crowded_seeds"
        ),
        pytest.param(-1, 1, 0, id="everything_crowded_and_overfull"),
    ],
)
def test_matches_brute_force_on_edited_passages_and_edge_cases(
    spark, monkeypatch, broadcast_bytes, sieve_blocks, max_places
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sieve, "MAX_BLOCKS", sieve_blocks)
    rng = random.Random(1)
    items = [
        " ".join(f"w{rng.randrange(30)}" for _ in range(size))
        for size in (5, 7, 9, 11, 12, 13, 25, 60)
    ]
    items += [items[-1].upper(), "w1 " * 20]

    def perturb(item):
        words = [word if rng.random() > 0.13 else "other" for word in item.split()]
        return " ".join(words[rng.choice([0, 0, 3]) :])

    rows = [
        (
            n,
            f"{make_prose(n, n % 3)} {perturb(rng.choice(items))}, {perturb(rng.choice(items))}",
        )
        for n in range(150)
    ]
    rows += [(None, items[6]), (906, items[6]), *edge_case_rows()]
    items += [None, ""]
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = collect_checked_rows(
        find_overlaps(docs, make_benchmark(spark, items), max_places=max_places),
        "overlaps",
    )
    assert_every_row_once(actual, rows)
    assert all(
        overlaps == sorted(brute_force(text, items)) for _, text, overlaps in actual
    )
    assert 50 < sum(bool(overlaps) for _, _, overlaps in actual) < 140


def test_tolerates_two_substitutions_but_not_three(spark):
    words = [f"w{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "other" if pos in positions else word for pos, word in enumerate(words)
        )
        for positions in substitutions
    ]
    actual = find_overlaps(
        make_documents(spark, texts), make_benchmark(spark, [" ".join(words)])
    ).collect()
    assert all(
        bool(row.overlaps) == (len(substitutions[row.doc_id]) == 2) for row in actual
    )


def test_completions_find_all_overlaps_when_all_seeds_are_hot_keys(spark, monkeypatch):
    def mark_only_seeds_as_hot(places, key, max_places):
        return sieve.Sieve.of(places.filter(F.lit(key == "seed")), F.col(key), 1000)

    monkeypatch.setattr(decontamination, "_crowded", mark_only_seeds_as_hot)
    items = [" ".join(f"w{size}x{pos}" for pos in range(size)) for size in range(7, 15)]
    texts = [
        " ".join(
            "other" if pos in positions else word
            for pos, word in enumerate(item.split())
        )
        for item in items
        for count in range(4)
        for positions in combinations(range(len(item.split())), count)
    ]
    actual = find_overlaps(
        make_documents(spark, texts), make_benchmark(spark, items)
    ).collect()
    assert all(row.overlaps == sorted(brute_force(row.text, items)) for row in actual)
    assert {overlap.item_id for row in actual for overlap in row.overlaps} == set(
        range(len(items))
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    materialized = {}

    def materialize_and_record(df, label):
        materialized[label] = frames.settle(df, label)
        return materialized[label]

    monkeypatch.setattr(decontamination, "settle", materialize_and_record)
    phrase = "which of the following statements is the true"
    items = [
        f"{phrase} {' '.join(f'q{item}x{pos}' for pos in range(item % 12 + 1))}"
        for item in range(400)
    ]
    texts = [
        f"{make_prose(n, 20)} {phrase} {make_prose(n + 500, 20)}" for n in range(300)
    ]
    texts += [f"{make_prose(1, 60_000)} {items[11]}", items[12]]
    overlaps_df = find_overlaps(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    flagged_df = overlaps_df.filter("size(overlaps) > 0").select(
        "doc_id", "overlaps.item_id"
    )
    assert sorted(flagged_df.collect()) == [(300, [11]), (301, [12])]
    assert materialized["alignments"].count() == 2


def test_text_without_spaces_is_compared_by_character(spark):
    overlaps_df = find_overlaps(
        make_documents(spark, ["前言一二三四五口七八九十百千万后"]),
        make_benchmark(spark, ["一二三四五六七八九十百千万"]),
    )
    assert overlaps_df.first().overlaps == [(0, 2, 15, 12)]


def test_rejects_seed_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(masks=("######",))


def test_handles_empty_inputs_and_uses_no_python_udfs(spark):
    assert (
        find_overlaps(
            make_documents(spark, []), make_benchmark(spark, [make_prose(1)])
        ).collect()
        == []
    )
    overlaps_df = find_overlaps(
        make_documents(spark, [make_prose(1)]), make_benchmark(spark, [])
    )
    assert overlaps_df.first().overlaps == []
    assert "Python" not in overlaps_df._jdf.queryExecution().executedPlan().toString()


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    docs = read_table(spark, sample_dir, "documents").collect()
    exact_match_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_overlaps(spark, sample_dir).collect()
        if row.contaminated
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        list(brute_force(row.text, items))
        for row in docs
        if row.doc_id in flagged_ids - exact_match_ids
    )
