"""Task size stays bounded as snapshots grow, and results do not depend on it. Records written here are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from scullery import session
from scullery.jobs.catalog import JOBS
from scullery.operators import groups
from scullery.operators.structure import drop_exact_duplicates
from scullery.plans import cleaning
from scullery.sources import storage
from scullery.sources.tables import DataFolder
from tests.support import collect_sorted_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
TASK_BYTES_LIMIT = str(16 * 2**20)


class JobStopped(Exception):
    """Raised to abort a job early, carrying the values captured at the patched step."""


def task_bytes(spark):
    return spark.conf.get(MAX_PARTITION_BYTES_KEY), spark.conf.get(
        ADVISORY_PARTITION_SIZE_KEY
    )


@pytest.mark.parametrize(
    ("job", "step"),
    [
        ("profile_table_shapes", "plans.model.restaurants"),
        ("reloaded_inspections", "plans.loading.Load.offer"),
    ],
)
def test_partitions_are_not_coalesced_into_large_tasks(
    spark, small_dir, monkeypatch, job, step
):
    def stop_job(*args, **kwargs):
        raise JobStopped(*task_bytes(spark))

    original_limits = task_bytes(spark)
    monkeypatch.setattr(session, "RECORDS_PER_TASK", 50)
    monkeypatch.setattr(f"scullery.{step}", stop_job)
    with pytest.raises(JobStopped) as exc_info:
        JOBS[job](spark, small_dir)
    assert exc_info.value.args == (TASK_BYTES_LIMIT, TASK_BYTES_LIMIT)
    assert task_bytes(spark) == original_limits


def test_task_scaling_preserves_lower_limits_and_skips_small_inputs(spark):
    with session.settings(
        spark, {MAX_PARTITION_BYTES_KEY: "1GB", ADVISORY_PARTITION_SIZE_KEY: "64k"}
    ):
        with session.scale_tasks_for(spark, 10**9):
            assert task_bytes(spark) == (TASK_BYTES_LIMIT, "65536")
        with session.scale_tasks_for(spark, 10):
            assert task_bytes(spark) == ("1GB", "64k")


@pytest.fixture
def stored_with(spark, monkeypatch):
    """Record the task byte limits in effect when each scratch table is materialized."""
    limits = {}
    original_materialize = storage.materialize

    def materialize_spy(df, label):
        limits[label] = task_bytes(spark)
        return original_materialize(df, label)

    monkeypatch.setattr(storage, "materialize", materialize_spy)
    return limits


@pytest.mark.parametrize(
    ("job", "steps", "order"),
    [
        ("check_quality_suite", ["checks"], Counter),
        ("profile_null_rates", ["nulls"], list),
        ("build_dim_restaurant", ["restaurants"], Counter),
        ("refresh_and_report", ["restaurants", "inspections", "grades"], list),
        ("snapshot_restatements", ["inspections"], Counter),
        ("replay_snapshots", ["loadability"], Counter),
    ],
)
def test_large_input_is_aggregated_with_task_size_limits(
    spark, small_dir, monkeypatch, stored_with, job, steps, order
):
    expected = order(JOBS[job](spark, small_dir).collect())
    assert stored_with == {}
    monkeypatch.setattr(session, "RECORDS_PER_TASK", 100)
    assert order(JOBS[job](spark, small_dir).collect()) == expected
    assert stored_with == dict.fromkeys(steps, (TASK_BYTES_LIMIT, TASK_BYTES_LIMIT))


def test_hot_key_records_are_materialized_with_task_size_limits(
    spark, monkeypatch, stored_with
):
    df = spark.range(4000).selectExpr(
        "id", "if(id < 3000, NULL, id) AS visit", "id % 700 AS code", "id % 3 AS note"
    )
    monkeypatch.setattr(session, "RECORDS_PER_TASK", 200)
    distinct_df = groups.distinct_records(
        df, "id", ["visit"], ["note"], records_per_task=200
    )
    assert stored_with == {"hot-records": (TASK_BYTES_LIMIT, TASK_BYTES_LIMIT)}
    assert collect_sorted_rows(distinct_df) == collect_sorted_rows(
        drop_exact_duplicates(df, "id", ["note"])
    )


def test_null_rates_shuffle_no_string_columns_except_camis(
    spark, small_dir, monkeypatch
):
    def stop_job(df, *args):
        raise JobStopped(*(name for name, dtype in df.dtypes if "string" in dtype))

    monkeypatch.setattr(cleaning, "distinct_records", stop_job)
    with pytest.raises(JobStopped) as exc_info:
        JOBS["profile_null_rates"](spark, small_dir)
    assert exc_info.value.args == ("camis",)


def test_marked_matches_routed_when_records_differ_by_unknown_column(
    spark, awkward_dir
):
    replicated_df = DataFolder(spark, awkward_dir).raw.withColumn(
        "copy", F.explode(F.lit([0, 1, 2]))
    )
    raw_df = replicated_df.withColumns(
        {"src_ord": F.expr("3 * src_ord + copy"), "copy": F.expr("nullif(copy % 2, 0)")}
    )
    pipeline = cleaning.Cleaning(raw_df)
    flags = {"unnamed": F.isnull("dba")}
    marked_df = pipeline.marked(flags)
    assert collect_sorted_rows(marked_df) == collect_sorted_rows(
        pipeline.routed.withColumns(flags).select(*marked_df.columns)
    )


def test_task_scaling_persists_when_earlier_overlapping_context_exits(spark):
    earlier_context = session.scale_tasks_for(spark, 30 * session.RECORDS_PER_TASK - 1)
    earlier_context.__enter__()
    with session.scale_tasks_for(spark, 30 * session.RECORDS_PER_TASK - 1):
        earlier_context.__exit__(None, None, None)
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "30"
        )
        assert task_bytes(spark) == (TASK_BYTES_LIMIT, TASK_BYTES_LIMIT)
