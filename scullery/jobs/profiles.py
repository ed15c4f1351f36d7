"""Profile each snapshot and the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from scullery.plans import field_profiles, model, profiling
from scullery.sources.tables import DataFolder


def profile_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's null rate after cleaning, per snapshot."""
    return profiling.null_rates(DataFolder(spark, data_dir).raw)


def profile_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records by snapshot and reject reason."""
    return profiling.reject_reasons(DataFolder(spark, data_dir).raw)


def profile_cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each cleaning rule nulled, filled or flagged, per snapshot."""
    return profiling.cleaning_metrics(DataFolder(spark, data_dir).raw)


def profile_unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent unparseable grade dates and record dates per snapshot."""
    return profiling.unparseable_times(DataFolder(spark, data_dir).raw)


def profile_violation_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's distinct records with a violation code, a description, both or neither."""
    return profiling.violation_completeness(DataFolder(spark, data_dir).raw)


def profile_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and columns of each table built from the latest snapshot, as a quick smoke test."""
    tables = model.transform(DataFolder(spark, data_dir).latest_raw).tables
    return profiling.table_shapes(
        {name: df.drop("load_date", "src_ord") for name, df in tables.items()}
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw field's cardinality per snapshot, as a cheap pre-load check."""
    return field_profiles.column_cardinality(DataFolder(spark, data_dir).raw)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw IDs, names, phone numbers and coordinates that appear in at least 0.5% of all rows."""
    return field_profiles.frequent_values(DataFolder(spark, data_dir).raw)


def profile_white_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are blank or contain irregular whitespace, per snapshot and raw field."""
    return field_profiles.profile_whitespace(DataFolder(spark, data_dir).raw)


def profile_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw restaurant names with multiple variants that differ only in case."""
    return field_profiles.case_variants(DataFolder(spark, data_dir).raw, "dba")


def profile_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw IDs, zip codes, numbers and dates that exactly match the expected format, per snapshot."""
    return field_profiles.formats(DataFolder(spark, data_dir).raw)


def profile_phone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw phone number formats, with every digit masked as 9."""
    return field_profiles.value_patterns(DataFolder(spark, data_dir).raw, "phone")


def profile_inspection_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by the program and type parsed from the raw inspection type."""
    return field_profiles.inspection_types(DataFolder(spark, data_dir).raw)


def profile_unlisted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw boroughs, grades and critical flags that do not exactly match an allowed value."""
    return field_profiles.unlisted_values(DataFolder(spark, data_dir).raw)


def profile_number_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, minimum and maximum of parseable scores and coordinates, per snapshot."""
    return field_profiles.number_ranges(DataFolder(spark, data_dir).raw)


def profile_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, minimum and maximum of parseable dates and the number of future dates, per snapshot."""
    return field_profiles.time_ranges(DataFolder(spark, data_dir).raw)


def profile_score_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged scores that would change if stored at one decimal place, with their rounded values."""
    staged_df = DataFolder(spark, data_dir).staged_table("fct_inspection")
    return field_profiles.rounding_changes(staged_df, "score", places=1)
