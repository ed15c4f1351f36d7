"""Tests for merging snapshots and releasing quarantined records. All records are synthetic."""

import json
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest
from scullery.plans import merging, model
from scullery.plans.releasing import release_quarantine
from scullery.schema import RESTAURANT_VALUES
from scullery.sources.store import Draft, TableStore
from scullery.sources.tables import DataFolder
from tests.support import (
    TODAY,
    collect_tables,
    collect_sorted_rows,
    run_sql,
    table,
    make_visit,
    write_folder,
)

INITIAL_ROWS = [
    make_visit("1", "2024-01-01", "OLD"),
    make_visit("1", "2024-03-03", "GONE"),
    make_visit("2", "2024-06-01", "KEPT"),
    make_visit("x", None),
]


def test_repeated_partition_overwrites_leave_other_partitions_untouched(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "store"))
    partition_expr = "string(id DIV 10)"
    initial_df = spark.range(30).selectExpr("id", "0 AS step")
    initial_df.write.parquet(str(tmp_path / "foreign"))
    draft = store.begin()
    draft.replace("own", initial_df, partition_expr)
    draft.adopt("adopted", str(tmp_path / "foreign"), initial_df.schema)
    original = draft.publish()
    for step in range(1, 21):
        draft = store.begin()
        for name in ("own", "adopted"):
            draft.replace_partitions(
                name,
                spark.range(20, 25, numPartitions=1).selectExpr(
                    "id", f"{step} AS step"
                ),
                partition_expr,
                ["1", "2"],
            )
        latest = draft.publish()
    for name in ("own", "adopted"):
        assert collect_sorted_rows(latest.read(name)) == [
            (id_, 0) for id_ in range(10)
        ] + [(id_, 20) for id_ in range(20, 25)]
        assert (
            len(latest.parts(name)) == 2
            and latest.parts(name)[0]["path"] == original.parts(name)[0]["path"]
        )
    assert latest.read("own", "0".__eq__).count() == 10
    obsolete = set(store.obsolete_folders(keep_versions=1))
    assert [original.locate(part) in obsolete for part in original.parts("own")] == [
        False,
        True,
        True,
    ]


def compute_expected_merge_stats(folder):
    """Yield the expected merge statistics for each snapshot, using a list-based reference implementation."""
    grain = "camis, inspection_date::DATE, inspection_program, inspection_type"
    outcome_columns = "action, TRY_CAST(score::VARCHAR AS DECIMAL(5, 1)), grade, grade_date::DATE, is_closed, is_uninspected"
    projections = {
        "restaurants": f"camis, ({', '.join(RESTAURANT_VALUES)})",
        "inspections": f"({grain}), ({outcome_columns})",
        "violations": f"({grain}), violation_code",
    }
    state = [
        run_sql(folder, f"SELECT {projection} FROM stored_{name}")[1]
        for name, projection in projections.items()
    ]
    sources = [
        run_sql(
            folder,
            f"SELECT load_date, {projection} FROM {{{{{name}}}}} ORDER BY src_ord DESC",
        )[1]
        for name, projection in projections.items()
    ]
    ((quarantine_count,),) = run_sql(folder, "SELECT count(*) FROM stored_quarantine")[
        1
    ]

    def upsert(target, source):
        existing = dict(target)
        inserted = [
            (key, values) for key, values in source.items() if key not in existing
        ]
        updated = [
            (key, source[key])
            for key, values in target
            if source.get(key, values) != values
        ]
        return (
            [(key, source.get(key, values)) for key, values in target] + inserted,
            inserted,
            updated,
            [],
        )

    for load_date, reject_count in run_sql(
        folder, "SELECT load_date, quarantined_rows FROM {{balance}} ORDER BY 1"
    )[1]:
        restaurants, inspections, violations = (
            [row[1:] for row in rows if row[0] == load_date] for rows in sources
        )
        cutoff = max(key[1] for key, _ in state[1] if key[1]) - timedelta(90)
        recent = {
            key: values
            for key, values in inspections
            if key[1] is None or key[1] >= cutoff
        }
        added, removed = (
            [row for row in rows if row[0] in recent] for rows in (violations, state[2])
        )
        violation_result = (
            [row for row in state[2] if row[0] not in recent] + added,
            added,
            [],
            removed,
        )
        results = [
            upsert(state[0], dict(restaurants)),
            upsert(state[1], recent),
            violation_result,
        ]
        changed = [inserted + updated for _, inserted, updated, _ in results]
        published = not (
            any(
                len(camis) > 12 or len(values[2] or "") > 50
                for camis, values in changed[0]
            )
            or any(len(key[0]) > 12 for key, _ in changed[1] + changed[2])
            or any(len(code) > 10 for _, code in changed[2])
        )
        if published:
            state, quarantine_count = [
                result[0] for result in results
            ], quarantine_count + reject_count
        restaurants_by_camis = dict(state[0])
        for name, rows, (_, *changes) in zip(
            ("dim_restaurant", "fct_inspection", "fct_violation"), state, results
        ):
            orphan_count = (
                0
                if rows is state[0]
                else sum(key[0] not in restaurants_by_camis for key, _ in rows)
            )
            yield load_date, name, published, *(
                published * len(affected) for affected in changes
            ), len(rows), orphan_count
        yield load_date, "quarantine", published, published * reject_count, 0, 0, quarantine_count, 0


def test_quarantine_release_loads_facts_atomically_and_idempotently(
    spark, tmp_path, monkeypatch
):
    def make_reject(camis, inspection_date, **fields):
        return {
            "camis": camis,
            "dba": "A",
            "inspection_date": inspection_date,
            "reject_reason": "invalid_camis",
            "raw_record": json.dumps(fields),
        }

    def fail_publish(*_):
        raise OSError("power cut")

    address = {"building": "1", "street": "ELM ROW", "zipcode": "10001"}
    rejects = [
        make_reject(
            None,
            "2026-08-01 10:00:00",
            **address,
            violation_code="02G",
            score=12.25,
            grade="A",
            is_critical=True,
        ),
        make_reject("1", "2026-08-01", violation_code="02G", grade="C"),
        make_reject("1", "2026-09-01 00:00:00", violation_code="04L", grade="B"),
        make_reject("1", "2026-09-01 00:00:01"),
        make_reject("1", "2026-08-02", score=9999.95),
        make_reject("1", "2026-08-02", violation_code="x" * 11),
        make_reject("1", "2026-08-02") | {"raw_record": "[]"},
        make_reject("2", "2026-08-02"),
    ]
    folder = write_folder(
        tmp_path,
        stored_restaurants=[{"camis": "1", "dba": "A", **address}],
        stored_inspections=[make_visit("1", TODAY, inspection_id=70)],
        stored_violations=[make_visit("1", TODAY, "10F", violation_id=90)],
        stored_quarantine=rejects,
    )
    warehouse = DataFolder(spark, folder).warehouse_copy()
    tables_before = collect_tables(warehouse.current())
    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(Draft, "publish", fail_publish)
        release_quarantine(warehouse, TODAY)
    assert collect_tables(warehouse.current()) == tables_before

    report = collect_sorted_rows(
        release_quarantine(warehouse, TODAY),
        "quarantine_id",
        "released",
        "new_inspection",
        "citations_after",
    )
    assert report == [
        (0, True, True, 2),
        (1, True, False, 2),
        (2, True, False, 2),
        *((id_, False, False, None) for id_ in range(3, 8)),
    ]
    version_after = warehouse.current()
    inspections = collect_sorted_rows(
        version_after.read("fct_inspection"),
        "inspection_id",
        "inspection_date",
        "score",
        "grade",
        "is_uninspected",
    )
    assert inspections == [
        (70, TODAY, None, None, False),
        (71, date(2026, 8, 1), Decimal("12.3"), "A", False),
    ]
    citations = collect_sorted_rows(
        version_after.read("fct_violation"),
        "violation_id",
        "violation_code",
        "is_critical",
    )
    assert citations == [
        (90, "10F", None),
        (91, "02G", True),
        (92, "02G", None),
        (93, "04L", None),
    ]
    assert (
        collect_tables(version_after)["quarantine"] == tables_before["quarantine"][3:]
    )
    assert (
        release_quarantine(warehouse, TODAY).filter("released").isEmpty()
        and warehouse.current() == version_after
    )
