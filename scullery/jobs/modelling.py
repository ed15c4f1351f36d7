"""Build the star schema from raw snapshots and track changes between snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scullery.analytics.reports import grades_by_borough
from scullery.functions.numbers import overflows_decimal
from scullery.operators.constraints import Table
from scullery.operators.numbering import number_rows, position_range
from scullery.plans import history, model, profiling, quality
from scullery.plans.cleaning import Cleaning
from scullery.plans.loading import stamp
from scullery.schema import (
    DIM_RESTAURANT,
    FCT_INSPECTION,
    FCT_VIOLATION,
    GRAIN,
    QUARANTINE,
    SCORE_TYPE,
    WAREHOUSE,
)
from scullery.session import run_concurrently
from scullery.sources.raw_layer import load_dates
from scullery.sources.storage import with_scaled_tasks, materialize
from scullery.sources.tables import DataFolder


def transform_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the latest snapshot into four tables and summarize the run. Fails on lost rows or duplicate keys."""
    raw_df = DataFolder(spark, data_dir).latest_raw
    star_schema = model.transform(raw_df)
    star_schema.require_unique_keys()
    return profiling.run_summary(raw_df, star_schema)


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough grade report from the latest snapshot and register the tables, with IDs, as temp views."""
    raw_df = DataFolder(spark, data_dir).latest_raw
    tables, positions = run_concurrently(
        spark,
        partial(model.star_tables, raw_df),
        partial(position_range, raw_df, "src_ord"),
    )

    def register_view(name: str) -> None:
        _assign_ids(tables[name], WAREHOUSE[name], positions).createOrReplaceTempView(
            name
        )

    run_concurrently(spark, *(partial(register_view, name) for name in tables))
    report_df = grades_by_borough(tables["fct_inspection"], tables["dim_restaurant"])
    return with_scaled_tasks(report_df, raw_df.count(), "grades").orderBy(
        F.desc("boro")
    )


def replay_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess every retained snapshot to find which dates could not be loaded and why."""
    return quality.check_load_readiness(DataFolder(spark, data_dir).raw)


def build_dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the restaurant dimension from the latest snapshot, using each restaurant's most recent inspection."""
    return model.restaurants_of(DataFolder(spark, data_dir).latest_raw).drop(
        "load_date", "src_ord"
    )


def build_fct_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per inspection in the latest snapshot, with IDs in source order."""
    raw_df = DataFolder(spark, data_dir).latest_raw
    return _assign_ids(
        model.inspections_of(raw_df), FCT_INSPECTION, position_range(raw_df, "src_ord")
    )


def build_fct_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest snapshot's violation facts, with the inspection grain columns and IDs in source order."""
    raw_df = DataFolder(spark, data_dir).latest_raw
    return _assign_ids(
        model.violations_of(raw_df), FCT_VIOLATION, position_range(raw_df, "src_ord")
    )


def build_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest snapshot's quarantine table, with reject reasons, JSON payloads and IDs in source order."""
    rejected_df = Cleaning(DataFolder(spark, data_dir).latest_raw).store_rejected()
    return _assign_ids(
        materialize(model.quarantine(rejected_df), "quarantine"), QUARANTINE
    )


def restaurants_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the restaurant dimension per snapshot, with the source position of each selected record."""
    return model.restaurants_of(DataFolder(spark, data_dir).raw)


def inspections_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inspection facts per snapshot, with the source position of each inspection's first record."""
    return model.inspections_of(DataFolder(spark, data_dir).raw)


def violations_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the violation facts per snapshot, with the source position of each record."""
    return model.violations_of(DataFolder(spark, data_dir).raw)


def quarantine_with_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every snapshot's rejects with the original record as the payload, including any invalid ID or date."""
    return model.quarantine(
        Cleaning(DataFolder(spark, data_dir).raw, keep_originals=True).store_rejected()
    )


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of the inspections added, removed or changed in each snapshot."""
    raw_df = DataFolder(spark, data_dir).raw
    cleaned_df = Cleaning(
        raw_df, only=["inspection_type", *history.RESTATED_FIELDS]
    ).every_row
    inspections_df = with_scaled_tasks(
        model.inspections(cleaned_df), raw_df.count(), "inspections"
    )
    return history.restatements(inspections_df, load_dates(raw_df))


def restaurant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of restaurant attributes, with the snapshot range each version was valid for."""
    raw_df = DataFolder(spark, data_dir).raw
    return history.restaurant_versions(model.restaurants_of(raw_df), load_dates(raw_df))


def conform_staged_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged restaurants to the warehouse schema. Coordinates that overflow become null."""
    return DIM_RESTAURANT.conform(
        DataFolder(spark, data_dir).staged_table(DIM_RESTAURANT.name)
    )


def conform_staged_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged inspections to the warehouse schema, assign IDs from 1 per batch and flag score overflows."""
    staged_df = DataFolder(spark, data_dir).staged_table(FCT_INSPECTION.name)
    numbered_df = number_rows(
        staged_df, "row_ord", "inspection_id", within=["batch_no"]
    )
    flagged_df = numbered_df.withColumn(
        "score_overflow", overflows_decimal(F.col("score"), SCORE_TYPE)
    )
    outcome_cols = [
        "action",
        "score",
        "score_overflow",
        "grade",
        "grade_date",
        "is_closed",
        "is_uninspected",
    ]
    return stamp(flagged_df, FCT_INSPECTION).select(
        "batch_no", "inspection_id", "row_ord", *GRAIN, *outcome_cols, "loaded_at"
    )


def number_staged_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign staged violations the consecutive per-batch IDs they would receive on load."""
    staged_df = DataFolder(spark, data_dir).staged_table(FCT_VIOLATION.name)
    return number_rows(
        staged_df, "row_ord", "violation_id", within=["batch_no"]
    ).select("violation_id", *staged_df.columns)


def _assign_ids(
    rows: DataFrame, table: Table, positions: range | None = None
) -> DataFrame:
    numbered_df = (
        number_rows(rows, "src_ord", table.id_column, positions=positions)
        if table.id_column
        else rows
    )
    return numbered_df.select(*(name for name in table.columns if name != "loaded_at"))
