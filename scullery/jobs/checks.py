"""Validate staged batches against warehouse constraints and snapshots against the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from scullery.plans import quality
from scullery.plans.cleaning import Cleaning
from scullery.sources.storage import with_scaled_tasks
from scullery.sources.tables import STAGED_NAMES, DataFolder

_BATCH_KEY = ["batch_no"]


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate restaurant keys and inspection grain keys in each staged batch."""
    return quality.check_unique_keys(DataFolder(spark, data_dir).staged, _BATCH_KEY)


def check_value_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative scores, unknown grades and unknown critical flags in each staged batch."""
    return quality.value_constraints(
        DataFolder(spark, data_dir).staged, "row_ord", _BATCH_KEY
    )


def check_column_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in each staged batch that are missing, too long or too large for their column."""
    report_df = quality.check_column_limits(
        DataFolder(spark, data_dir).staged, "row_ord", _BATCH_KEY
    )
    return report_df.replace(STAGED_NAMES, subset="table_name")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows in each staged batch that have no matching restaurant in the same batch."""
    report_df = quality.foreign_keys(DataFolder(spark, data_dir).staged, _BATCH_KEY)
    return report_df.replace(STAGED_NAMES, subset="table_name")


def check_strict_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each snapshot whether every distinct record has an all-digit restaurant ID."""
    return quality.check_strict_ids(
        Cleaning(DataFolder(spark, data_dir).raw, only=[]).distinct
    )


def check_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PASS or FAIL for 14 data quality checks on each cleaned snapshot, including rejected records."""
    pipeline = Cleaning(DataFolder(spark, data_dir).raw)
    return with_scaled_tasks(
        quality.run_quality_suite(pipeline.fill(pipeline.routed)),
        pipeline.flat.count(),
        "checks",
    )


def inspection_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inspections whose records conflict on score, grade or action, which the fact table does not show."""
    return quality.grain_conflicts(DataFolder(spark, data_dir).raw)
