from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from scullery.llm.logistic import sigmoid
from scullery.llm.quality_classifier import (
    estimate_class_prior,
    minimise_risk,
    score_quality,
)
from scullery.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def make_crawl(size):
    """Generate (doc_id, text) rows, intentionally corrupting three in every ten."""
    transforms = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: text[:40] * 20,
        *[str] * 7,
    ]
    return [(n, transforms[n % 10](make_prose(n, 60 + n % 90))) for n in range(size)]


def test_risk_minimisation_finds_unlabelled_negatives_without_overfitting():
    rng = np.random.default_rng(1)
    positives, unlabelled_positives, negatives = (
        np.column_stack([np.ones(n), rng.normal(mean, 0.3, n)])
        for n, mean in ((500, 0), (700, 0), (300, 2))
    )
    unlabelled = np.vstack([unlabelled_positives, negatives])
    weights = minimise_risk(positives, unlabelled, prior=0.7)
    assert (unlabelled_positives @ weights > 0).mean() > 0.98 and (
        negatives @ weights < 0
    ).mean() > 0.98
    high_prior_weights = minimise_risk(positives, unlabelled, prior=0.9)
    assert (
        sigmoid(unlabelled @ high_prior_weights).mean()
        - 0.9 * sigmoid(positives @ high_prior_weights).mean()
        > -0.02
    )


def test_estimates_class_prior_from_positive_only_bins():
    trusted_counts = np.array([4000, 5000, 1000, 0])
    all_counts = np.array([24_000, 30_000, 16_000, 30_000])
    assert estimate_class_prior(trusted_counts, all_counts) == pytest.approx(0.6)


def test_learns_without_negative_labels_on_edge_cases_regardless_of_partitioning(spark):
    rows = make_crawl(600) + edge_case_rows()
    trusted_df = make_documents(
        spark,
        [(n, "") for n in [*range(300), 5, None, 777] if n is None or n % 10 >= 3],
    )
    scored_df, model = score_quality(
        with_clashing_columns(make_documents(spark, rows)), trusted_df, max_rows=400
    )
    scores = scored_df.collect()
    assert Counter(row.doc_id for row in scores) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in scores)
    assert model.prior == pytest.approx(0.7, abs=0.04)
    scores_by_id = dict(scores)
    assert (
        np.mean([(scores_by_id[n] >= 0.3) == (n % 10 >= 3) for n in range(300, 600)])
        > 0.97
    )
    assert scores_by_id[900] == scores_by_id[901]
    rescored_df, _ = score_quality(
        make_documents(spark, rows[::-1], 5), trusted_df, max_rows=400
    )
    assert Counter(rescored_df.collect()) == Counter(scores)


def test_empty_trusted_set_and_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert score_quality(make_documents(spark, [make_prose(1)]), empty_df)[
        0
    ].collect() == [(0, 0.5)]
    assert score_quality(empty_df, empty_df)[0].collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    rows = (
        quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.85
        )
