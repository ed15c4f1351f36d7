"""Simple listings and counts for drilling down into report metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.analytics.star import (
    IS_SCORED,
    grade_count_aggregates,
    select_non_null_attributes,
    join_restaurant_attributes,
)
from scullery.functions.numbers import mean, percentage
from scullery.functions.records import row_to_json
from scullery.operators.structure import aggregate
from scullery.schema import RESTAURANT_TEXT

_SUMMARY_COLUMNS = ["inspection_id", "camis", "inspection_date", "score", "grade"]
_PROGRAM_TYPE_COLUMNS = ["inspection_program", "inspection_type"]


def join_inspections_with_restaurants(
    inspections: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Add the restaurant name and borough to each inspection; both are null if no restaurant matches."""
    enriched = join_restaurant_attributes(
        inspections, restaurants.select("camis", "dba", "boro"), "left"
    )
    return enriched.select(*_SUMMARY_COLUMNS, "dba", "boro")


def join_scores_with_cuisines(
    inspections: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return scored inspections with their restaurant's cuisine, excluding those without one."""
    enriched = join_restaurant_attributes(
        inspections.filter(IS_SCORED),
        select_non_null_attributes(restaurants, "cuisine_description"),
        "inner",
    )
    return enriched.select(*_SUMMARY_COLUMNS, "cuisine_description")


def sort_newest_first(inspections: DataFrame) -> DataFrame:
    """Sort inspections by date and then id, both descending, with null dates last."""
    return inspections.select(*_SUMMARY_COLUMNS).orderBy(
        F.desc_nulls_last("inspection_date"), F.desc("inspection_id")
    )


def get_worst_inspections(inspections: DataFrame, limit: int = 100) -> DataFrame:
    """Return the inspections with the highest scores, breaking ties by lowest id."""
    return (
        inspections.filter(IS_SCORED)
        .select(*_SUMMARY_COLUMNS)
        .orderBy(F.desc("score"), "inspection_id")
        .limit(limit)
    )


def count_citations_per_restaurant(violations: DataFrame) -> DataFrame:
    """Count citations for each restaurant that has at least one."""
    return aggregate(violations, ["camis"], citations=F.count("*"))


def count_grades_per_restaurant(inspections: DataFrame) -> DataFrame:
    """Count letter grades per inspected restaurant, returning zero where it has none."""
    return aggregate(inspections, ["camis"], **grade_count_aggregates())


def count_restaurants_per_code(violations: DataFrame) -> DataFrame:
    """Return the exact count of distinct restaurants cited for each violation code."""
    return aggregate(
        violations, ["violation_code"], restaurants=F.count_distinct("camis")
    )


def get_code_labels(violations: DataFrame) -> DataFrame:
    """Return each code's minimum description by code point, so the result is independent of row order."""
    return aggregate(
        violations, ["violation_code"], description=F.min("violation_description")
    )


def compute_program_scores(inspections: DataFrame) -> DataFrame:
    """Compute the mean score per program and type to one decimal place; null for groups with no scores."""
    return aggregate(
        inspections,
        _PROGRAM_TYPE_COLUMNS,
        avg_score=mean(F.sum("score"), F.count("score"), places=1),
    )


def compute_program_grade_rates(inspections: DataFrame) -> DataFrame:
    """Compute the percentage of letter grades that are A per program and type; null for groups with no grades."""
    counts = grade_count_aggregates()
    return aggregate(
        inspections,
        _PROGRAM_TYPE_COLUMNS,
        pct_a=percentage(counts["grade_a"], counts["graded_inspections"]),
    )


def to_json_documents(restaurants: DataFrame) -> DataFrame:
    """Serialize each restaurant's id, name, address, phone and cuisine as a JSON object, including null fields."""
    return restaurants.select(
        "camis", row_to_json(["camis", *RESTAURANT_TEXT]).alias("document")
    )
