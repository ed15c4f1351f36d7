"""The four standard reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scullery.analytics.star import (
    HAS_LETTER_GRADE,
    IS_SCORED,
    grade_count_aggregates,
    select_non_null_attributes,
    roll_up,
    with_follow_up,
)
from scullery.functions.numbers import mean, percentage
from scullery.operators.structure import aggregate


def grades_by_borough(inspections: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return A, B and C grade counts and the percentage of A grades by each restaurant's current borough."""
    return (
        roll_up(
            inspections.filter(HAS_LETTER_GRADE),
            select_non_null_attributes(restaurants, "boro"),
            **grade_count_aggregates(),
        )
        .drop("restaurants")
        .withColumn("pct_a", percentage("grade_a", "graded_inspections"))
        .orderBy(F.desc("boro"))
    )


def compute_critical_violation_shares(violations: DataFrame) -> DataFrame:
    """Compute each critical violation code's share of all critical citations."""
    critical_violations = violations.filter("is_critical")
    code_counts = aggregate(
        critical_violations,
        ["violation_code"],
        description=F.min("violation_description"),
        times_cited=F.count("*"),
    )
    # The unpartitioned window is safe because it holds only one row per code.
    total_citations = F.sum("times_cited").over(Window.partitionBy())
    return code_counts.withColumn(
        "pct_of_critical", percentage("times_cited", total_citations, places=2)
    )


def top_critical_violations(violations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most cited critical codes. Shares are computed before the limit is applied."""
    return (
        compute_critical_violation_shares(violations)
        .orderBy(F.desc("times_cited"), "violation_code")
        .limit(limit)
    )


def compute_cuisine_scores(
    inspections: DataFrame, restaurants: DataFrame, min_restaurants: int = 50
) -> DataFrame:
    """Compute the mean score and A-grade rate for cuisines with at least ``min_restaurants`` scored restaurants."""
    cuisine_totals = roll_up(
        inspections.filter(IS_SCORED),
        select_non_null_attributes(restaurants, "cuisine_description"),
        inspections=F.count("*"),
        points=F.sum("score"),
        **grade_count_aggregates(),
    )
    return cuisine_totals.filter(f"restaurants >= {min_restaurants}").select(
        "cuisine_description",
        "restaurants",
        "inspections",
        mean("points", "inspections", places=1).alias("avg_score"),
        percentage("grade_a", "graded_inspections").alias("pct_a"),
    )


def worst_cuisines(
    inspections: DataFrame,
    restaurants: DataFrame,
    min_restaurants: int = 50,
    limit: int = 15,
) -> DataFrame:
    """Return the cuisines with the highest (worst) rounded mean score."""
    cuisine_scores = compute_cuisine_scores(inspections, restaurants, min_restaurants)
    return cuisine_scores.orderBy(F.desc("avg_score"), "cuisine_description").limit(
        limit
    )


def grade_recovery(inspections: DataFrame) -> DataFrame:
    """Compute how often a B or C improves to an A at the restaurant's next graded inspection."""
    counts = aggregate(
        with_follow_up(inspections).filter("grade != 'A'"),
        [F.expr("grade AS starting_grade")],
        with_followup=F.count("next_grade"),
        improved_to_a=F.expr("count_if(next_grade = 'A')"),
    )
    return counts.withColumn(
        "pct_to_a", percentage("improved_to_a", "with_followup")
    ).orderBy("starting_grade")
