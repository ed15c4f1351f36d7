"""Check that task counts for the steps after cleaning scale with the snapshot's record count."""

import io
import re
from contextlib import redirect_stdout

import pytest

from scullery import session
from scullery.sources.storage import materialize

MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def get_shuffle_partition_count(spark):
    with redirect_stdout(plan := io.StringIO()):
        spark.range(10).repartition("id").explain()
    return int(re.search(r"hashpartitioning\(.*, (\d+)\)", plan.getvalue())[1])


class JobStoppedEarly(Exception):
    """Raised to abort a job early, carrying the scan and shuffle partition counts."""


def test_task_scaling_increases_but_never_reduces_partition_counts(spark):
    files = materialize(spark.range(24, numPartitions=24), "rows").inputFiles()

    def get_partition_counts():
        return spark.read.parquet(
            *files
        ).rdd.getNumPartitions(), get_shuffle_partition_count(spark)

    with session.settings(spark, {MIN_SCAN_PARTITIONS_KEY: "1"}):
        with session.scale_tasks_for(
            spark, 30 * session.RECORDS_PER_TASK - 1
        ), session.scale_tasks_for(spark, 0):
            assert get_partition_counts() == (24, 30)
        assert get_partition_counts() == (1, 8)
