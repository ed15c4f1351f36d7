"""Clean, deduplicate and route the rows of every raw snapshot."""

from pyspark.sql import DataFrame, SparkSession

from scullery.operators.constraints import enforce_constraints
from scullery.plans.cleaning import Cleaning, reconcile_row_counts
from scullery.schema import (
    CLEAN_FIELDS,
    COORDINATES,
    GEOGRAPHY_CODES,
    ADDRESS_FIELDS,
    SECONDARY_DATES,
    TEXT_FIELDS,
    VIOLATION_VALUES,
)
from scullery.sources.storage import materialize
from scullery.sources.tables import DataFolder


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records within each snapshot, keeping the first occurrence and the number of copies."""
    return _build_cleaning(spark, data_dir).distinct.select(
        "src_ord", "load_date", *TEXT_FIELDS, "copies"
    )


def clean_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each row's ID, name, phone and cuisine, filling missing names from the same restaurant."""
    pipeline = _build_cleaning(spark, data_dir)
    df = pipeline.every_row.select(
        "src_ord", "load_date", "camis", "dba", "phone", "cuisine_description"
    )
    return pipeline.fill(df, ["dba"])


def clean_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each row's borough and address, filling missing zip codes from the same restaurant."""
    pipeline = _build_cleaning(spark, data_dir)
    df = pipeline.every_row.select(
        "src_ord", "load_date", "camis", "boro", *ADDRESS_FIELDS
    )
    return pipeline.fill(df, ["zipcode"])


def clean_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each row's geography codes and null out coordinates outside the city."""
    return _build_cleaning(spark, data_dir).every_row.select(
        "src_ord", *COORDINATES, *GEOGRAPHY_CODES
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's three dates, converting the not-yet-inspected placeholder to a flag."""
    df = _build_cleaning(spark, data_dir).every_row
    return df.select("src_ord", "inspection_date", "is_uninspected", *SECONDARY_DATES)


def clean_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's program, type, action and closure flag, plus its score and grade where valid."""
    df = _build_cleaning(spark, data_dir).every_row
    return df.select(
        "src_ord",
        "inspection_program",
        "inspection_type",
        "action",
        "is_closed",
        "score",
        "grade",
    )


def clean_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each row's violation and classify it as critical, not critical or neither."""
    return _build_cleaning(spark, data_dir).every_row.select(
        "src_ord", *VIOLATION_VALUES
    )


def filled_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows missing a name or valid zip code, filled from the same restaurant where possible."""
    pipeline = _build_cleaning(spark, data_dir)
    df = pipeline.every_row.select("src_ord", "load_date", "camis", "dba", "zipcode")
    return pipeline.fill(df.filter("dba IS NULL OR zipcode IS NULL"))


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's routing outcome: dropped as a duplicate, quarantined with a reason, or kept."""
    return Cleaning(DataFolder(spark, data_dir).raw, only=[]).fates()


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of every snapshot, with all rules applied and missing values filled."""
    return _build_cleaning(spark, data_dir).kept.select(
        "src_ord", "load_date", *CLEAN_FIELDS
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected records of every snapshot, cleaned where possible, with their reject reason."""
    return (
        _build_cleaning(spark, data_dir)
        .store_rejected()
        .select("src_ord", "load_date", *CLEAN_FIELDS, "reject_reason")
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each snapshot's raw row count with its kept, quarantined and duplicate counts. Fails on a mismatch."""
    pipeline = Cleaning(DataFolder(spark, data_dir).raw, only=[])
    reconciliation_df = materialize(
        reconcile_row_counts(pipeline.flat, pipeline.routed), "balance"
    )
    enforce_constraints(reconciliation_df, "NOT balanced")
    return reconciliation_df


def _build_cleaning(spark: SparkSession, data_dir: str) -> Cleaning:
    return Cleaning(DataFolder(spark, data_dir).raw)
