"""Preview a single cleaning rule on every raw row, to verify the rule or debug an unexpected value."""

from pyspark.sql import DataFrame, SparkSession

from scullery.plans import rules
from scullery.plans.profiling import rule_preview
from scullery.sources.tables import DataFolder


def preview_permit_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ID with its validated all-digit ID."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.permit_id)


def preview_restaurant_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw name with its cleaned value, filled from the same restaurant if missing."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.restaurant_name)


def preview_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw borough with its validated value, or null if invalid."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.borough)


def preview_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw zip code with its validated value, filled from the same restaurant if missing or invalid."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.postal_code)


def preview_phone_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw phone number with its normalized value."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.phone_number)


def preview_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw cuisine with its whitespace-normalized value."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.cuisine)


def preview_inspection_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw inspection date with its parsed timestamp and the not-yet-inspected flag."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.inspection_time)


def preview_program_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw inspection type with the program and type parsed from it."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.program_and_type)


def preview_action_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw action with its normalized text and closure flag."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.action_taken)


def preview_inspection_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw score with its validated numeric value."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.inspection_score)


def preview_inspection_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw grade with its validated value, or null if invalid."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.inspection_grade)


def preview_secondary_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw grade date and record date with its parsed timestamp."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.secondary_dates)


def preview_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw critical flag with its validated value and boolean equivalent."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.criticality)


def preview_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw coordinates with their validated values."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.coordinates)


def preview_geography_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's six raw geography codes with their normalized values."""
    return rule_preview(DataFolder(spark, data_dir).raw, rules.geography_codes)
