import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from scullery.llm.queries import read_table, repeated_strings
from scullery.llm.suffix_array import build_suffix_array
from scullery.llm.suffix_dedup import drop_repeated_strings
from scullery.session import settings
from tests.llm.corpus import (
    assert_every_row_once,
    collect_checked_rows,
    make_documents,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def brute_force(texts, length):
    """Return the removed spans and remaining bytes for each text by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[pos : pos + length])
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[hash(data[pos : pos + length])] > 1:
                duplicate_mask[pos : pos + length] = b"\x01" * length
        runs = [run.span() for run in re.finditer(b"\x01+", duplicate_mask)]
        results[text] = (
            runs,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return results


def assert_sorted(symbols):
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


def test_suffix_array_is_correct_for_all_short_strings():
    for size in range(9):
        for symbols in product(range(3), repeat=size):
            assert_sorted(symbols)


@example_settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 20)),
        max_size=12,
    )
)
def test_suffix_array_is_correct_for_periodic_strings(runs):
    assert_sorted([symbol for period, repeats in runs for symbol in period * repeats])


def test_matches_brute_force_on_edge_cases(spark):
    passage = make_prose(1000, 300)
    rows = [
        (
            n,
            f"{make_prose(n, 2 * n)}#{n}{passage[n : n + 380 + 3 * n]}{n}#{make_prose(n + 500, 90)}",
        )
        for n in range(40)
    ]
    other_passage = make_prose(2000, 300)
    rows += [
        (50, "a" * 400),
        (51, "b" * 401),
        (52, "é" * 5000),
        (53, other_passage[:399] + "!" + other_passage[:399]),
    ]
    rows += [
        (54, other_passage[400:800] + "!" + other_passage[400:800]),
        (55, other_passage[900:1100]),
        (56, other_passage[1100:1400]),
        (57, other_passage[900:1400]),
    ]
    rows += edge_case_rows()
    actual = collect_checked_rows(
        drop_repeated_strings(with_clashing_columns(make_documents(spark, rows))),
        "deduplicated",
    )
    expected = brute_force([row[1] for row in rows], 400)
    assert_every_row_once(actual, rows)
    assert all(tuple(result) == expected[text] for _, text, result in actual)
    assert {
        doc_id for doc_id, _, result in actual if result.removed and (doc_id or 0) >= 50
    } == {51, 52, 54, 908}


@pytest.mark.parametrize(
    ("length", "stride", "max_pieces"),
    [(12, 1, 2000), (12, 5, 3), (16, 16, 2000), (40, 8, 1)],
)
def test_result_is_independent_of_stride_segmentation_and_anchor_skew(
    spark, monkeypatch, length, stride, max_pieces
):
    monkeypatch.setattr("scullery.llm.suffix_dedup._SEGMENT_WINDOWS", 30)
    rng = random.Random(length)
    phrases = [
        "".join(rng.choices("ab\x00é", k=rng.randrange(1, length))) for _ in range(25)
    ]
    texts = ["".join(rng.choices(phrases, k=rng.randrange(12))) for _ in range(120)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        actual = drop_repeated_strings(
            make_documents(spark, texts), length, stride, max_pieces
        ).collect()
    expected = brute_force(texts, length)
    assert all(tuple(row.deduplicated) == expected[row.text] for row in actual)
    assert any(row.deduplicated.removed and row.deduplicated.kept for row in actual)


def test_empty_input(spark):
    assert drop_repeated_strings(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    results = brute_force([row.text for row in docs], 400)

    def build_expected_row(row):
        size, (runs, deduplicated) = len(row.text.encode()), results[row.text]
        return (
            row.doc_id,
            size,
            size - len(deduplicated),
            len(runs),
            sha256(deduplicated).hexdigest(),
        )

    assert sorted(repeated_strings(spark, sample_dir).collect()) == sorted(
        map(build_expected_row, docs)
    )
