"""Test that wide records are deduplicated in bounded partitions regardless of file size. All records are synthetic."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from scullery.jobs.catalog import JOBS
from scullery.operators import groups
from scullery.operators.structure import drop_exact_duplicates
from scullery.plans import cleaning, model
from scullery.session import settings
from tests.support import collect_sorted_rows

SLICING_JOBS = [
    "clean_snapshot",
    "check_quality_suite",
    "violations_by_snapshot",
    "profile_null_rates",
    "build_dim_restaurant",
    "refresh_and_report",
]


class JobStopped(Exception):
    """Raised to abort a job early, carrying the rows it was about to write."""


def records(spark, key_expr):
    return spark.range(4000).selectExpr(
        "id", f"{key_expr} AS visit", "nullif(id % 3, 0) AS code", "id % 2 AS note"
    )


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("discard", [[], ["note"]])
@pytest.mark.parametrize(
    "visit",
    ["nullif(id DIV 20, 0)", "if(id < 2000, NULL, id DIV 20)"],
    ids=["even", "hot"],
)
def test_repartitioning_preserves_deduplication_result(spark, visit, discard):
    df = records(spark, visit)
    deduped_df = groups.distinct_records(
        df, "id", ["visit"], discard, records_per_task=200
    )
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        drop_exact_duplicates(df, "id", discard)
    )


def test_partition_size_is_bounded_for_uniform_and_skewed_keys(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        uniform_df = groups.distinct_records(
            records(spark, "id"), "id", ["visit"], records_per_task=25
        )
        assert max_partition_rows(uniform_df) < 50
        skewed_df = records(spark, "id DIV 4000").withColumn("note", F.col("id"))
        assert (
            max_partition_rows(
                groups.distinct_records(
                    skewed_df, "id", ["visit"], records_per_task=200
                )
            )
            < 1000
        )


def test_keys_near_task_size_limit_do_not_skew_partitions(spark):
    df = records(spark, "if(id < 3600, id DIV 180, id)").withColumn("note", F.col("id"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_rows(
                groups.distinct_records(df, "id", ["visit"], records_per_task=200)
            )
            < 250
        )


def test_removes_duplicates_for_hot_frequent_and_rare_keys(spark):
    key_expr = "CASE WHEN id < 1000 THEN -1 WHEN id < 2500 THEN nullif(id DIV 150, 10) ELSE id DIV 8 END"
    df = records(spark, key_expr).withColumnRenamed("note", "a.note")
    deduped_df = groups.distinct_records(df, "id", ["visit"], records_per_task=200)
    assert Counter(deduped_df.collect()) == Counter(
        drop_exact_duplicates(df, "id").collect()
    )


def shuffle_partition_counts(df):
    with redirect_stdout(plan := io.StringIO()):
        df.explain()
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan.getvalue())
    ]


@pytest.mark.parametrize(
    ("records_per_task", "sizes"), [(25, [161]), (8, [167, 167, 167]), (2, [2001])]
)
def test_partition_count_is_not_capped(spark, records_per_task, sizes):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduped_df = groups.distinct_records(
            records(spark, "id"), "id", ["visit"], records_per_task=records_per_task
        )
        assert shuffle_partition_counts(deduped_df) == sizes
        assert deduped_df.rdd.getNumPartitions() == sum(sizes)


@pytest.mark.parametrize("discard", [[], ["note"]])
def test_split_shuffles_colocate_duplicates(spark, discard):
    df = records(spark, "if(id < 500, -1, nullif(id DIV 15, 100))")
    deduped_df = groups.distinct_records(
        df, "id", ["visit"], discard, records_per_task=19
    )
    assert shuffle_partition_counts(deduped_df) == [106, 106]
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        drop_exact_duplicates(df, "id", discard)
    )


@pytest.mark.parametrize("job", SLICING_JOBS)
def test_job_splits_300_partitions_across_two_shuffles(
    spark, small_dir, monkeypatch, job
):
    def deduplicate_in_small_partitions(df, *args):
        return groups.distinct_records(df, *args, records_per_task=df.count() // 300)

    monkeypatch.setattr(cleaning, "distinct_records", deduplicate_in_small_partitions)
    partition_counts = shuffle_partition_counts(JOBS[job](spark, small_dir))
    assert len(partition_counts) >= 2
    assert all(150 <= count < 200 for count in partition_counts)
