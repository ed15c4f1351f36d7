"""Machine learning jobs on the warehouse tables. Forecasts are trained only on data before their cutoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scullery.learning import effects, forecasts, segments
from scullery.sources.tables import DataFolder

TRAINING_CUTOFF = date(2024, 7, 1)


def predict_grade_recovery(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each B or C improves to an A, so follow-ups can target unlikely recoveries."""
    data = DataFolder(spark, data_dir)
    return forecasts.predict_recovery(
        data.inspections, data.violations, data.restaurants, cutoff
    )


def predict_inspection_score(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each inspection's score from the restaurant's history, to prioritize high-risk restaurants."""
    data = DataFolder(spark, data_dir)
    return forecasts.predict_scores(
        data.inspections, data.violations, data.restaurants, cutoff
    )


def predict_next_violations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each restaurant's five most likely violation codes, as a checklist for inspectors."""
    return segments.predict_violation_codes(
        DataFolder(spark, data_dir).violations, cutoff
    )


def cluster_violation_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into six segments by violation profile, to target staff training or repairs."""
    return segments.cluster_profiles(DataFolder(spark, data_dir).violations)


def adjusted_cuisine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cuisine's mean score, controlling for neighbourhood effects."""
    data = DataFolder(spark, data_dir)
    return effects.adjusted_cuisine_scores(data.inspections, data.restaurants)
