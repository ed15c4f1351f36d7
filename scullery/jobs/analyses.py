"""Analytics jobs on the warehouse tables: enforcement lists, trends, locations, permits and quarantined records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scullery.analytics import citations, grades, permits, places, rejects, trends
from scullery.sources.storage import scratch_folder
from scullery.sources.store import TableStore
from scullery.sources.tables import DataFolder

BACKLOG_DATE = date(2025, 3, 1)


def inspection_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a denormalized table of inspections with restaurant attributes and a citation summary."""
    data = DataFolder(spark, data_dir)
    transaction = TableStore(spark, scratch_folder(spark, "marts").uri).begin()
    transaction.replace(
        "inspection_mart",
        citations.build_inspection_mart(
            data.inspections, data.violations, data.restaurants
        ),
    )
    return transaction.publish().read("inspection_mart")


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's current grade, inspection history and rank within its cuisine."""
    data = DataFolder(spark, data_dir)
    return grades.build_scorecard(data.inspections, data.restaurants)


def unrecovered_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants whose C grade was not followed by an A, to target for enforcement."""
    data = DataFolder(spark, data_dir)
    return grades.find_unrecovered_restaurants(data.inspections, data.restaurants)


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grade transitions and elapsed time between consecutive graded inspections."""
    return grades.compute_grade_transitions(DataFolder(spark, data_dir).inspections)


def closure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurant closure episodes, from the initial closure through any re-closures to reopening."""
    return grades.closure_episodes(DataFolder(spark, data_dir).inspections)


def violation_code_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List violation codes with their current description and any variation in description or criticality."""
    return citations.build_violation_code_catalog(
        DataFolder(spark, data_dir).violations
    )


def repeat_critical_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each critical violation recurs at the same restaurant within a year."""
    return citations.compute_repeat_violation_rates(
        DataFolder(spark, data_dir).violations
    )


def top_violations_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cuisine's three most cited critical codes, compared with their citywide frequency."""
    data = DataFolder(spark, data_dir)
    return citations.get_top_violations_by_cuisine(data.violations, data.restaurants)


def frequent_violation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four violation codes cited in the same inspection."""
    return citations.find_frequent_violation_sets(
        DataFolder(spark, data_dir).violations
    )


def cuisine_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cuisine's score distribution around the grade A threshold, which the mean does not show."""
    data = DataFolder(spark, data_dir)
    return trends.compute_cuisine_distribution(data.inspections, data.restaurants)


def borough_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inspections, closures and the grade A rate by borough and month, with a rolling 12-month rate."""
    data = DataFolder(spark, data_dir)
    return trends.compute_monthly_trend(data.inspections, data.restaurants)


def inspection_backlog(
    spark: SparkSession, data_dir: str, today: date = BACKLOG_DATE
) -> DataFrame:
    """Count restaurants never inspected or last inspected over a year ago, by zip code, borough and city."""
    data = DataFolder(spark, data_dir)
    return trends.compute_backlog(data.inspections, data.restaurants, today)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of scores per borough and year."""
    data = DataFolder(spark, data_dir)
    return trends.estimate_score_quantiles(data.inspections, data.restaurants)


def approx_restaurant_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct restaurants inspected per borough over a rolling 12-month window."""
    data = DataFolder(spark, data_dir)
    return trends.estimate_restaurant_coverage(data.inspections, data.restaurants)


def nearby_restaurant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's latest score with those of restaurants within 100 metres."""
    data = DataFolder(spark, data_dir)
    return places.compute_nearby_scores(data.inspections, data.restaurants)


def score_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of the city with worse-than-average scores."""
    data = DataFolder(spark, data_dir)
    return places.find_hotspots(data.inspections, data.restaurants)


def duplicate_permit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate permits: pairs with the same premises and nearly identical names."""
    return permits.find_duplicate_candidates(DataFolder(spark, data_dir).restaurants)


def linked_permit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of permits linked by a shared phone number or premises."""
    return permits.find_linked_groups(DataFolder(spark, data_dir).restaurants)


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize where rejected records come from and the resulting data loss in the warehouse."""
    data = DataFolder(spark, data_dir)
    return rejects.summarize_rejects(data.quarantine, data.restaurants)


def quarantine_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each record rejected for an invalid ID to its likely restaurant by name and address."""
    data = DataFolder(spark, data_dir)
    return rejects.recover_ids(data.quarantine, data.restaurants)
