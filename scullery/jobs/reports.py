"""The four standard reports on the warehouse tables, with supporting listings and counts."""

from pyspark.sql import DataFrame, SparkSession

from scullery.analytics import listings, reports, star
from scullery.sources.tables import DataFolder


def report_grades_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boroughs by their A, B and C grade counts and their grade A rate."""
    data = DataFolder(spark, data_dir)
    return reports.grades_by_borough(data.inspections, data.restaurants)


def report_top_critical_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most cited critical codes, with their share of all critical citations."""
    return reports.top_critical_violations(DataFolder(spark, data_dir).violations)


def report_cuisine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 cuisines with the worst mean score, among those with at least 50 restaurants."""
    data = DataFolder(spark, data_dir)
    return reports.worst_cuisines(data.inspections, data.restaurants)


def report_grade_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a B or C is followed by an A at the next graded inspection."""
    return reports.grade_recovery(DataFolder(spark, data_dir).inspections)


def critical_violation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all critical citations for every critical code, not just the top 10."""
    return reports.compute_critical_violation_shares(
        DataFolder(spark, data_dir).violations
    )


def comparable_cuisine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores for every cuisine with at least 50 restaurants, not just the worst 15."""
    data = DataFolder(spark, data_dir)
    return reports.compute_cuisine_scores(data.inspections, data.restaurants)


def graded_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections that have a date and a grade of A, B or C."""
    return star.filter_graded(DataFolder(spark, data_dir).inspections)


def grade_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graded inspection with the grade and date of the restaurant's next graded inspection."""
    return star.with_follow_up(DataFolder(spark, data_dir).inspections)


def inspections_with_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join inspections to restaurants to add the restaurant name and borough."""
    data = DataFolder(spark, data_dir)
    return listings.join_inspections_with_restaurants(
        data.inspections, data.restaurants
    )


def scores_with_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scored inspections to their restaurant's cuisine, excluding those with no known cuisine."""
    data = DataFolder(spark, data_dir)
    return listings.join_scores_with_cuisines(data.inspections, data.restaurants)


def inspections_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all inspections by date descending, with undated placeholders last."""
    return listings.sort_newest_first(DataFolder(spark, data_dir).inspections)


def worst_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 inspections with the highest scores."""
    return listings.get_worst_inspections(DataFolder(spark, data_dir).inspections)


def citations_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations per restaurant."""
    return listings.count_citations_per_restaurant(
        DataFolder(spark, data_dir).violations
    )


def grades_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count A, B and C grades for each inspected restaurant."""
    return listings.count_grades_per_restaurant(DataFolder(spark, data_dir).inspections)


def restaurants_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct restaurants cited for each violation code."""
    return listings.count_restaurants_per_code(DataFolder(spark, data_dir).violations)


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one deterministic label for each violation code."""
    return listings.get_code_labels(DataFolder(spark, data_dir).violations)


def program_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score by inspection program and type."""
    return listings.compute_program_scores(DataFolder(spark, data_dir).inspections)


def program_grade_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grade A rate among letter grades by inspection program and type."""
    return listings.compute_program_grade_rates(DataFolder(spark, data_dir).inspections)


def restaurants_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each restaurant as a JSON document, for export to systems that do not read Parquet."""
    return listings.to_json_documents(DataFolder(spark, data_dir).restaurants)
