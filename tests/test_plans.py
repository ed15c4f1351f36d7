"""Check that physical plans have the properties needed to scale to large inputs."""

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from scullery.jobs.catalog import JOBS
from scullery.session import settings
from scullery.sources.storage import materialize, scratch_folder

FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "Exchange SinglePartition",
)


@pytest.fixture
def plan_of(spark, small_dir):
    def explain(job, mode="simple"):
        output = io.StringIO()
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "5000",
        }
        with settings(spark, conf), redirect_stdout(output):
            JOBS[job](spark, small_dir).explain(mode)
        return output.getvalue()

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("clean_dates", 0),
        ("clean_outcome", 0),
        ("drop_exact_duplicates", 1),
        ("violations_by_snapshot", 1),
        ("inspections_by_snapshot", 1),
        ("build_dim_restaurant", 2),
        ("clean_identity", 3),
        ("snapshot_restatements", 2),
        ("restaurant_history", 3),
        ("comparable_cuisine_scores", 3),
    ],
)
def test_shuffle_count(plan_of, job, shuffles):
    assert plan_of(job).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "job",
    ["clean_snapshot", "build_fct_violation", "refresh_and_report", "closure_episodes"],
)
def test_plan_has_no_forbidden_operators(plan_of, job):
    plan = plan_of(job)
    assert [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan] == []


@pytest.mark.parametrize(
    "job", ["clean_snapshot", "build_dim_restaurant", "inspections_by_snapshot"]
)
def test_plan_has_no_window_over_raw_rows(plan_of, job):
    assert "Window" not in plan_of(job)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(load_date,2026-09-01)" in plan_of("build_dim_restaurant")
    assert "ReadSchema: struct<src_ord:bigint,score:string>" in plan_of(
        "preview_inspection_score"
    )
    plan = plan_of("report_grades_by_borough")
    assert "In(grade, [A,B,C])" in plan
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "camis:string,grade:string",
        "camis:string,boro:string",
    ]


def test_inspections_scan_reads_only_required_columns(plan_of):
    (columns,) = re.findall(
        "ReadSchema: struct<(.*)>", plan_of("inspections_by_snapshot")
    )
    assert len(columns.split(",")) == 9


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("clean_snapshot", 1),
        ("check_quality_suite", 1),
        ("rejected_rows", 0),
        ("quarantine_with_originals", 0),
    ],
)
def test_full_records_are_scanned_at_most_once(spark, plan_of, job, scans):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            len(
                re.findall(
                    r"raw_inspections\.parquet.*ReadSchema: .*violation_description",
                    plan_of(job),
                )
            )
            == scans
        )


def test_response_bodies_are_not_shuffled(plan_of):
    assert "Exchange hashpartitioning" not in plan_of("feed_as_table")


def test_critical_violations_report_scans_fact_table_once(plan_of):
    assert plan_of("report_top_critical_violations").count("FileScan") == 1


def test_unused_columns_are_hashed_before_shuffle(plan_of):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), 8\)", plan_of("check_strict_id")
    )[-1]
    assert len(shuffle_keys.split(", ")) == 4


@pytest.mark.parametrize(
    "job", ["clean_snapshot", "build_dim_restaurant", "inspections_by_snapshot"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, plan_of, job):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(job, "codegen"))
    assert max(map(int, method_sizes)) < 8000


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "rows").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")
