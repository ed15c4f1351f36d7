"""Test sketch estimates against exact results, and models against held-out outcomes or a closed-form solution."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scullery.jobs import analyses, predictions, profiles
from scullery.jobs.predictions import TRAINING_CUTOFF
from scullery.learning import forecasts, segments
from scullery.learning.effects import adjusted_cuisine_scores
from scullery.plans.field_profiles import column_cardinality
from scullery.sources.tables import DataFolder
from tests.support import collect_sorted_rows, run_sql, table

BEFORE_CUTOFF = f"inspection_date < DATE '{TRAINING_CUTOFF}'"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def assert_near(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_cardinality(spark, folder):
    exact_query = """SELECT load_date, column_name, count(raw_value), count(DISTINCT raw_value)
               FROM {{raw_values}} GROUP BY ALL"""
    estimates = collect_sorted_rows(profiles.approx_column_cardinality(spark, folder))
    for row, expected in zip(
        estimates, sorted(sql_rows(folder, exact_query)), strict=True
    ):
        assert row[:3] == expected[:3] and (row[3] == 0) == (expected[3] == 0)
        assert_near(row[3], expected[3])


def test_cardinality_is_invariant_to_duplicates_partitioning_and_order(spark):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "DATE '2026-09-01' AS load_date", "string(id) AS camis"
    )
    input_dfs = (
        df,
        df.union(df),
        df.repartition(7),
        df.sortWithinPartitions(F.desc("camis")),
    )
    assert (
        len(
            {
                column_cardinality(input_df, ["camis"]).first().approx_distinct
                for input_df in input_dfs
            }
        )
        == 1
    )


def test_frequent_values(spark, folder):
    fields = ("camis", "dba", "phone", "latitude", "longitude")
    values = sql_rows(
        folder,
        f"SELECT column_name, raw_value FROM {{{{raw_values}}}} WHERE column_name IN {fields}",
    )
    row_count = len(values) / len(fields)
    exact_counts = Counter(value for value in values if value[1] is not None)
    estimates = {
        row[:2]: row.approx_rows
        for row in profiles.approx_frequent_values(spark, folder).collect()
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * row_count
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[value])
            <= 0.0025 * row_count
            <= exact_counts[value]
        )


def test_score_quantiles(spark, folder):
    scores_query = """SELECT boro, year(inspection_date), list(score::DOUBLE) FROM {{described}}
                WHERE COLUMNS('^(boro|inspection_date|score)$') IS NOT NULL GROUP BY ALL"""
    estimates = collect_sorted_rows(analyses.approx_score_quantiles(spark, folder))
    for row, (*key, scores) in zip(
        estimates, sorted(sql_rows(folder, scores_query)), strict=True
    ):
        assert row[:3] == (*key, len(scores))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in scores
            assert np.less(scores, estimate).mean() <= quantile + 0.005
            assert np.less_equal(scores, estimate).mean() >= quantile - 0.005


def test_restaurant_coverage(spark, folder):
    exact_query = """SELECT DISTINCT boro, inspection_month, count(*) OVER twelve, count(DISTINCT camis) OVER twelve
               FROM {{described}} WHERE boro IS NOT NULL AND inspection_date IS NOT NULL
               WINDOW twelve AS (PARTITION BY boro ORDER BY inspection_month RANGE INTERVAL 11 MONTHS PRECEDING)"""
    estimates = collect_sorted_rows(analyses.approx_restaurant_coverage(spark, folder))
    for row, expected in zip(
        estimates, sorted(sql_rows(folder, exact_query)), strict=True
    ):
        assert row[:3] == expected[:3]
        assert_near(row[3], expected[3])


def test_adjusted_scores_match_closed_form_ridge_solution(spark, folder):
    query = "SELECT cuisine_description, zipcode, score::DOUBLE FROM {{described}}"
    samples = pd.DataFrame(
        sql_rows(folder, query), columns=["cuisine", "zip", "score"]
    ).dropna()
    features = pd.get_dummies(samples[["cuisine", "zip"]], dtype=float)
    mean = samples.score.mean()
    weights = np.linalg.solve(
        features.T @ features + 10 * np.eye(features.shape[1]),
        features.T @ (samples.score - mean),
    )
    effects = dict(zip(features.columns, weights))
    expected = {
        cuisine: pytest.approx(
            (len(scores), scores.mean(), mean + effects[f"cuisine_{cuisine}"]), abs=1e-9
        )
        for cuisine, scores in samples.groupby("cuisine").score
    }
    data = DataFolder(spark, folder)
    result_df = adjusted_cuisine_scores(data.inspections, data.restaurants)
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_ridge_fit_raises_when_not_converged(spark, small_dir):
    data = DataFolder(spark, small_dir)
    with pytest.raises(ArithmeticError, match="2 steps"):
        adjusted_cuisine_scores(data.inspections, data.restaurants, max_steps=2)


def test_clustering_separates_profiles_that_differ_only_in_rare_codes(spark):
    codes_expr = "concat(transform(sequence(1, 300), code -> string(code)), array_repeat('rare ' || id % 6, 100))"
    violations_df = spark.range(60).selectExpr(
        "string(id) AS camis", f"explode({codes_expr}) AS violation_code"
    )
    rows = segments.cluster_profiles(violations_df).collect()
    assert (
        len({(int(row.camis) % 6, row.cluster_id) for row in rows})
        == len({row.cluster_id for row in rows})
        == 6
    )
    assert max(row.distance for row in rows) < 1e-9


def test_categorical_features_do_not_collide(spark):
    training_date = TRAINING_CUTOFF.replace(year=2023)
    inspections_df = spark.range(1500 * 61).selectExpr(
        "id AS inspection_id",
        "string(id) AS camis",
        f"if(id < 1500, DATE '{TRAINING_CUTOFF}', DATE '{training_date}') AS inspection_date",
        "string(id % 1500) AS inspection_program",
        "string(NULL) AS inspection_type",
        "id % 2 * 30 AS score",
        "false AS is_closed",
    )
    empty_dfs = (
        table(spark, name, []) for name in ("stored_violations", "stored_restaurants")
    )
    rows = forecasts.predict_scores(
        inspections_df, *empty_dfs, TRAINING_CUTOFF
    ).collect()
    assert {(row.actual_score, round(row.predicted_score)) for row in rows} == {
        (0, 5),
        (30, 25),
    }


def test_clusters_have_exact_centroid_distances_and_explain_variance(spark, folder):
    violations = pd.DataFrame(
        sql_rows(folder, "SELECT camis, violation_code FROM stored_violations")
    )
    counts = pd.crosstab(violations[0], violations[1]).loc[
        lambda pdf: pdf.sum(axis=1) >= 5
    ]
    proportions = counts.div(counts.sum(axis=1), axis=0)
    assignments = (
        predictions.cluster_violation_profiles(spark, folder)
        .toPandas()
        .set_index("camis")
        .sort_index()
    )
    assert assignments.citations.to_dict() == counts.sum(axis=1).to_dict()
    assert set(assignments.cluster_id) == set(range(6))
    assert (
        assignments.cluster_id.groupby(proportions.apply(tuple, axis=1)).nunique() == 1
    ).all()
    centroids = proportions.groupby(assignments.cluster_id).transform("mean")
    assert list(assignments.distance) == pytest.approx(
        list(np.linalg.norm(proportions - centroids, axis=1)), abs=1e-9
    )
    assert (assignments.distance**2).sum() <= 0.85 * (
        (proportions - proportions.mean()) ** 2
    ).to_numpy().sum()


def test_score_predictions_outperform_mean_baseline(spark, sample_dir):
    scored_clause = "FROM stored_inspections WHERE score IS NOT NULL AND"
    predictions_df = predictions.predict_inspection_score(spark, sample_dir)
    holdout_rows = sql_rows(
        sample_dir,
        f"SELECT inspection_id, camis, score::DOUBLE {scored_clause} NOT {BEFORE_CUTOFF}",
    )
    assert collect_sorted_rows(predictions_df.drop("predicted_score")) == sorted(
        holdout_rows
    )
    ((training_mean,),) = sql_rows(
        sample_dir, f"SELECT avg(score) {scored_clause} {BEFORE_CUTOFF}"
    )
    actual, predicted = np.array(
        collect_sorted_rows(predictions_df, "actual_score", "predicted_score")
    ).T
    assert predicted.min() >= 0
    assert np.linalg.norm(actual - predicted) <= 0.98 * np.linalg.norm(
        actual - training_mean
    )


def test_recovery_predictions_outperform_random_baseline(spark, sample_dir):
    rows = collect_sorted_rows(predictions.predict_grade_recovery(spark, sample_dir))
    holdout_query = "SELECT inspection_id, camis, next_grade = 'A' FROM {{follow_ups}} WHERE grade <> 'A' AND NOT "
    assert [row[:3] for row in rows] == sorted(
        sql_rows(sample_dir, holdout_query + BEFORE_CUTOFF)
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    positive_probs, negative_probs = (
        [row[3] for row in rows if row[2] is label] for label in (True, False)
    )
    assert np.greater.outer(positive_probs, negative_probs).mean() >= 0.55


def test_forecasts_do_not_leak_future_data(spark, small_dir):
    data = DataFolder(spark, small_dir)
    horizon = "DATE '2024-10-31'"

    def run_perturbed_forecast(predict, predicate):
        inspections_df = data.inspections.withColumns(
            {
                "score": F.expr(f"if({predicate}, score + 50, score)"),
                "is_closed": F.expr(f"is_closed OR {predicate}"),
            }
        )
        predictions_df = predict(
            inspections_df,
            data.violations.where(f"NOT {predicate}"),
            data.restaurants,
            TRAINING_CUTOFF,
        )
        in_horizon_df = predictions_df.join(
            inspections_df.where(f"inspection_date <= {horizon}"),
            "inspection_id",
            "left_semi",
        )
        return [row[-1] for row in collect_sorted_rows(in_horizon_df)]

    last_date = (
        data.inspections.where(f"inspection_date <= {horizon}")
        .agg(F.max("inspection_date"))
        .first()[0]
    )
    for predict, operator in (
        (forecasts.predict_scores, ">="),
        (forecasts.predict_recovery, ">"),
    ):
        baseline = run_perturbed_forecast(predict, "false")
        assert baseline and run_perturbed_forecast(
            predict, f"inspection_date {operator} DATE '{last_date}'"
        ) == pytest.approx(baseline)


def test_violation_predictions_outperform_popularity_baseline_without_leakage(
    spark, sample_dir
):
    pairs_query = "SELECT DISTINCT camis, violation_code FROM stored_violations WHERE "
    training_pairs, holdout_pairs = (
        set(sql_rows(sample_dir, pairs_query + predicate))
        for predicate in (BEFORE_CUTOFF, f"NOT {BEFORE_CUTOFF}")
    )
    restaurant_ids = {camis for camis, _ in training_pairs}
    code_counts = Counter(code for _, code in training_pairs)
    rows = collect_sorted_rows(predictions.predict_next_violations(spark, sample_dir))
    predicted_pairs = {(camis, code) for camis, _, code in rows}
    assert [row[:2] for row in rows] == [
        (camis, rank) for camis in sorted(restaurant_ids) for rank in range(1, 6)
    ]
    assert (
        len(predicted_pairs) == len(rows)
        and {code for _, code in predicted_pairs} <= code_counts.keys()
    )
    baseline_pairs = {
        (camis, code)
        for camis in restaurant_ids
        for code, _ in code_counts.most_common(5)
    }
    assert len(predicted_pairs & holdout_pairs) >= 1.1 * len(
        baseline_pairs & holdout_pairs
    )
    training_df = (
        DataFolder(spark, sample_dir).violations.where(BEFORE_CUTOFF).repartition(3)
    )
    assert (
        collect_sorted_rows(
            segments.predict_violation_codes(training_df, TRAINING_CUTOFF)
        )
        == rows
    )


def test_models_handle_minimal_training_data(spark):
    inspection = {
        "camis": "1",
        "inspection_date": TRAINING_CUTOFF,
        "score": 20,
        "grade": "B",
    }
    training_date = TRAINING_CUTOFF.replace(year=2020)
    violations = [
        {"camis": camis, "inspection_date": training_date, "violation_code": camis}
        for camis in "11111222222"
    ]
    inspections_df = table(spark, "stored_inspections", [inspection])
    violations_df = table(spark, "stored_violations", violations)
    inputs = (
        inspections_df,
        violations_df,
        table(spark, "stored_restaurants", []),
        TRAINING_CUTOFF,
    )
    assert collect_sorted_rows(forecasts.predict_scores(*inputs)) == [(0, "1", 20, 0)]
    assert collect_sorted_rows(forecasts.predict_recovery(*inputs)) == [
        (0, "1", None, 0.5)
    ]
    expected_rankings = [("1", 1, "1"), ("1", 2, "2"), ("2", 1, "2"), ("2", 2, "1")]
    assert (
        collect_sorted_rows(
            segments.predict_violation_codes(violations_df, TRAINING_CUTOFF)
        )
        == expected_rankings
    )
    assert collect_sorted_rows(
        segments.cluster_profiles(violations_df), "camis", "distance"
    ) == [("1", 0), ("2", 0)]
