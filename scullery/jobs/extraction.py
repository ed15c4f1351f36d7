"""Ingest recorded API responses into the raw layer and read snapshots back from it."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scullery.functions.records import quoted
from scullery.operators.structure import (
    aggregate,
    drop_nested_columns,
    empty_dataframe,
    normalize_column_names,
)
from scullery.plans.refresh import extract
from scullery.schema import RAW_SCHEMA
from scullery.sources.raw_layer import EmptySnapshotError, RawLayer, read_snapshot
from scullery.sources.responses import (
    IncompletePullError,
    field_catalog,
    pull_records,
    expand_extra_fields,
    flatten_records,
)
from scullery.sources.storage import scratch_folder
from scullery.sources.tables import DataFolder

logger = logging.getLogger(__name__)

PULL_DATE = date(2026, 9, 2)


def extract_raw_snapshot(
    spark: SparkSession, data_dir: str, load_date: date = PULL_DATE
) -> DataFrame:
    """Write the API pull as a raw snapshot for ``load_date`` and read back its known fields.

    If the pull is incomplete or empty, log a warning, skip the write and return an empty DataFrame.
    """
    empty_df = empty_dataframe(spark, RAW_SCHEMA)
    try:
        path = extract(
            DataFolder(spark, data_dir).responses,
            scratch_folder(spark, "raw").uri,
            load_date,
        )
    except (IncompletePullError, EmptySnapshotError) as error:
        logger.warning("no snapshot for %s: %s", load_date, error)
        return empty_df
    return read_snapshot(spark, path).select(*empty_df.columns)


def feed_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key in the API records, flagging nested fields and column name collisions."""
    return field_catalog(_read_feed_records(spark, data_dir))


def feed_as_table(
    spark: SparkSession, data_dir: str, *, rename: bool = True
) -> DataFrame:
    """Flatten the sparse API records into one column per source key, keeping nested values as JSON."""
    df = expand_extra_fields(
        flatten_records(_read_feed_records(spark, data_dir).drop("fetch_id")),
        rename=rename,
    )
    return df.withColumns(
        {
            name: F.to_json(quoted(name))
            for name, dtype in df.dtypes
            if dtype == "variant"
        }
    )


def feed_with_normal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API records with trimmed, lowercased column names. Fails on a name collision."""
    return normalize_column_names(feed_as_table(spark, data_dir, rename=False))


def feed_without_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API records as used for deduplication, dropping fields that hold an object or array in any row."""
    df = expand_extra_fields(
        flatten_records(_read_feed_records(spark, data_dir).drop("fetch_id"))
    )
    return drop_nested_columns(normalize_column_names(df))


def write_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest snapshot to its date partition and read it back from the returned path."""
    layer = RawLayer(spark, scratch_folder(spark, "raw").uri)
    (path,) = layer.write(DataFolder(spark, data_dir).latest_raw)
    return read_snapshot(spark, path)


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots to a raw layer and read the latest, based on the partition directory names."""
    return _build_raw_layer(spark, data_dir).read()


def read_earliest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots to a raw layer and read only the earliest, to simulate a replay."""
    layer = _build_raw_layer(spark, data_dir)
    return layer.read(layer.dates()[0])


def raw_layer_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots, rewrite the latest to simulate a retry, and summarize each partition."""
    layer = _build_raw_layer(spark, data_dir)
    layer.write(DataFolder(spark, data_dir).latest_raw)
    return aggregate(
        layer.read_all(),
        ["load_date"],
        row_count=F.count("*"),
        located_rows=F.count("location"),
        first_src_ord=F.min("src_ord"),
        last_src_ord=F.max("src_ord"),
        is_latest=F.expr(f"load_date = DATE '{layer.latest_date()}'"),
    )


def _build_raw_layer(spark: SparkSession, data_dir: str) -> RawLayer:
    layer = RawLayer(spark, scratch_folder(spark, "raw").uri)
    layer.write(DataFolder(spark, data_dir).raw)
    return layer


def _read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = DataFolder(spark, data_dir).responses
    try:
        return pull_records(responses_df)
    except IncompletePullError as error:
        logger.warning("the pull is incomplete: %s", error)
        return pull_records(responses_df.filter("false"))
