"""Tests for load publishing, rejection, interruption and reporting. All records and account details are synthetic."""

import json
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from scullery.jobs import modelling
from scullery.operators.constraints import ConstraintError, enforce_constraints
from scullery.plans import model, quality
from scullery.schema import CLEAN_FIELDS, WAREHOUSE
from scullery.sources.store import TableStore
from scullery.sources.tables import STAGED_NAMES, DataFolder
from tests.support import (
    TODAY,
    assert_same_rows,
    collect_tables,
    collect_sorted_rows,
    run_sql,
    table,
)

NOON = datetime(2024, 3, 10, 12)


def staged(spark, restaurants=(), inspections=(), violations=()):
    rows_by_table = dict(zip(STAGED_NAMES, (restaurants, inspections, violations)))
    return {
        name: table(spark, source, rows_by_table[name])
        for name, source in STAGED_NAMES.items()
    }


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


def test_draft_is_isolated_until_published_and_old_versions_stay_readable(spark, store):
    first_draft = store.begin()
    first_draft.append_all(a=spark.range(1), b=spark.range(1), c=spark.range(0))
    first_draft.publish(tag="first")
    second_draft = store.begin()
    second_draft.append("a", spark.range(5, 6))
    second_draft.replace("b", spark.range(7, 8))
    assert collect_tables(store.current()) == {"a": [(0,)], "b": [(0,)], "c": []}
    second_draft.publish()
    assert collect_tables(store.current()) == {"a": [(0,), (5,)], "b": [(7,)], "c": []}
    assert (store.version(1).tag, collect_sorted_rows(store.version(1).read("b"))) == (
        "first",
        [(0,)],
    )
    assert store.obsolete_folders(keep_versions=2) == []
    assert [
        folder.rpartition("/")[2] for folder in store.obsolete_folders(keep_versions=1)
    ] == ["b"]


def test_appended_parts_are_compacted_by_generation(spark, store):
    part_counts = []
    for step in range(9):
        draft = store.begin()
        draft.append("t", spark.range(step, step + 1, numPartitions=1), compact_after=3)
        part_counts.append(len(draft.publish().parts("t")))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert collect_sorted_rows(store.current().read("t")) == [
        (step,) for step in range(9)
    ]


def test_publish_fails_on_concurrent_write_conflict(store):
    stale_draft = store.begin()
    store.begin().publish(tag="faster")
    with pytest.raises(FileExistsError):
        stale_draft.publish(tag="slower")
    assert store.current().tag == "faster"


def test_each_constraint_check_can_fail_a_load(spark, awkward_dir):
    tables = DataFolder(spark, awkward_dir).staged
    scope = ["batch_no"]
    for report_df in (
        quality.check_unique_keys(tables, scope),
        quality.value_constraints(tables, "row_ord", scope),
        quality.check_column_limits(tables, "row_ord", scope),
        quality.foreign_keys(tables, scope),
    ):
        with pytest.raises(ConstraintError) as exc_info:
            enforce_constraints(report_df)
        assert {row.batch_no for row in exc_info.value.broken}.isdisjoint({2, 9})


def test_report_views_match_built_tables(spark, awkward_dir):
    modelling.refresh_and_report(spark, awkward_dir)
    for name in WAREHOUSE:
        expected_df = getattr(modelling, f"build_{name}")(spark, awkward_dir)
        assert spark.table(name).dtypes == expected_df.dtypes
        assert collect_sorted_rows(
            spark.sql(f"SELECT * FROM {name}")
        ) == collect_sorted_rows(expected_df)


def test_truncated_constraint_error_reports_total_count(spark):
    with pytest.raises(ConstraintError, match="the first 100 of 249"):
        enforce_constraints(spark.range(250).toDF("violations"))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_quarantine_stores_all_rejected_records_as_json(request, spark, data):
    folder = request.getfixturevalue(data)
    columns, rejects = run_sql(
        folder, "FROM {{records}} WHERE fate <> 'kept' ORDER BY src_ord"
    )
    rejects = [dict(zip(columns, row)) for row in rejects]
    quarantine_rows = (
        modelling.build_quarantine(spark, folder).orderBy("quarantine_id").collect()
    )
    latest_rejects = [reject for reject in rejects if reject["load_date"] == TODAY]
    for quarantine_id, (row, reject) in enumerate(
        zip(quarantine_rows, latest_rejects, strict=True), start=1
    ):
        timestamp = reject["inspection_date"] and reject["inspection_date"].isoformat(
            " ", "seconds"
        )
        assert row[:5] == (
            quarantine_id,
            reject["camis"],
            reject["dba"],
            timestamp,
            reject["fate"],
        )
        payload = json.loads(row.raw_record)
        payload |= {
            key: datetime.fromisoformat(text)
            for key, text in payload.items()
            if key.endswith("date") and text
        }
        assert payload == {name: reject[name] for name in CLEAN_FIELDS} | {
            "reject_reason": reject["fate"]
        }

    raw_dates = dict(
        run_sql(folder, "SELECT src_ord, inspection_date FROM raw_inspections")[1]
    )
    originals = collect_sorted_rows(
        modelling.quarantine_with_originals(spark, folder), "src_ord", "raw_record"
    )
    actual = [
        (src_ord, json.loads(raw_record)["original"]["inspection_date"])
        for src_ord, raw_record in originals
    ]
    assert actual == [
        (reject["src_ord"], raw_dates[reject["src_ord"]]) for reject in rejects
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_staged_inspections_are_conformed_with_single_load_timestamp(
    request, spark, data
):
    folder = request.getfixturevalue(data)
    rows = modelling.conform_staged_inspections(spark, folder).collect()
    assert_same_rows(
        [row[:-1] for row in rows], run_sql(folder, "FROM {{conformed_inspections}}")[1]
    )
    (loaded_at,) = {row.loaded_at for row in rows}
    assert abs(datetime.now(UTC) - loaded_at.replace(tzinfo=UTC)).total_seconds() < 1800
