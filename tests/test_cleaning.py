"""Test the cleaning rules and star schema against hand-computed results. All records are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from scullery.functions.text import trim
from scullery.operators.constraints import ConstraintError
from scullery.operators.rules import rule
from scullery.plans import model, quality, rules
from scullery.plans.cleaning import Cleaning
from scullery.schema import GEOGRAPHY_CODES, OPTIONAL_FIELDS
from tests.support import collect_sorted_rows, table

MIDNIGHT_1900 = "1900-01-01T00:00:00.000"

RULE_CASES = {
    "permit_id": {" 0123 ": "0123", "12a": None, "12.0": None, "-1": None, "": None},
    "restaurant_name": {
        " joe's \t pizza ": "JOE'S PIZZA",
        "straße ﬁn": "STRASSE FIN",
        "  ": None,
    },
    "borough": {" Bronx ": "Bronx", "BRONX": None, "0": None, "Staten  Island": None},
    "house_number": {" 12  a": "12 A", "": None},
    "street_name": {"elm\n row ": "ELM ROW"},
    "postal_code": {
        " 01234 ": "01234",
        "1234": None,
        "10001-1234": None,
        "10001.0": None,
    },
    "phone_number": {
        "(212) 555-0100": "212-555-0100",
        "12125550100": None,
        "__________": None,
    },
    "cuisine": {" Soul   Food ": "Soul Food", "": None},
    "inspection_time": {
        MIDNIGHT_1900: (None, True),
        "1900-01-02": (datetime(1900, 1, 2), False),
        "junk": (None, False),
        None: (None, False),
    },
    "program_and_type": {
        "a / b / c": ("a", "b / c"),
        "a/b": ("a/b", None),
        "a / ": ("a", None),
        " / b": (None, "b"),
    },
    "action_taken": {
        "Closed  by DOHMH": ("Closed by DOHMH", True),
        "re-closed by dohmh": ("re-closed by dohmh", True),
        "re-opened by DOHMH": ("re-opened by DOHMH", False),
        None: (None, False),
    },
    "inspection_score": {
        "0": 0,
        "12.5": 12.5,
        "99999": 99999,
        "-1": None,
        "n/a": None,
        "NaN": None,
    },
    "inspection_grade": {" a ": "A", "G": None, "AB": None, "": None},
    "secondary_dates": {
        (MIDNIGHT_1900, "2024-02-30T00:00:00.000"): (datetime(1900, 1, 1), None)
    },
    "cited_code": {" 02g ": "02g", " ": None},
    "cited_wording": {"too  warm " * 2000: ("too warm " * 2000).strip()},
    "criticality": {
        "Critical": ("Critical", True),
        " Not Critical ": ("Not Critical", False),
        "Not Applicable": ("Not Applicable", None),
        "critical": (None, None),
    },
    "coordinates": {
        ("40.4", "-74.3"): (40.4, -74.3),
        ("41.0", "-73.6"): (41.0, -73.6),
        **dict.fromkeys(
            [("0", "0"), ("40.7", "-75"), ("40.7", None), ("x", "-74")], (None, None)
        ),
    },
    "geography_codes": {
        ("12.0", "0", "0.0", "00", "000100", "1.00"): (
            "12",
            None,
            None,
            "00",
            "000100",
            "1.00",
        )
    },
}

FIRST, RETURN = "Cycle / First", "Cycle / Return"
SCENARIO_FIELDS = "camis dba boro zipcode inspection_date inspection_type score grade violation_code critical_flag".split()
SCENARIO_ROWS = [
    ("100", None, "Bronx", "bad", "2024-01-10", FIRST, "20", "B", "02G", "Critical"),
    (
        "100",
        "joe's",
        "Bronx",
        "10451",
        "2024-01-10",
        FIRST,
        "20",
        "B",
        "10F",
        "Not Critical",
    ),
    (
        "100",
        "joe's",
        "Bronx",
        "10451",
        "2024-01-10",
        FIRST,
        "20",
        "B",
        "10F",
        "Not Critical",
    ),
    (
        "100",
        "Joes II",
        "Queens",
        "11101",
        "2024-03-01",
        RETURN,
        "5",
        "a",
        None,
        "Not Applicable",
    ),
    ("200", None, "0", None, MIDNIGHT_1900, None, None, None, None, "Not Applicable"),
    ("X9", "Cafe", "Bronx", "10451", "junk", FIRST, "3", "A", "02G", "Critical"),
    ("300", "Deli", "Queens", "11101", "junk", FIRST, "9", "A", "04L", "Critical"),
    ("300", None, "Queens", None, "2024-05-05", FIRST, "30", "C", "02G", "Critical"),
    (
        "300",
        "Deli",
        "Queens",
        "11101",
        "2099-01-01",
        RETURN,
        "2",
        "A",
        None,
        "Not Applicable",
    ),
    ("300", None, "Queens", None, "2024-05-05", FIRST, "30", "c", "02G", "Critical"),
    (None, None, "Bronx", None, "2024-02-02", FIRST, "7", "A", None, "Not Applicable"),
]


def as_tuple(value):
    return value if isinstance(value, tuple) else (value,)


@pytest.fixture(scope="module")
def story(spark):
    records = [
        dict(zip(SCENARIO_FIELDS, row), cuisine_description="Pizza")
        for row in SCENARIO_ROWS
    ]
    return table(spark, "raw_inspections", records).repartition(3)


@pytest.mark.parametrize(
    "standard", rules.STANDARD_RULES, ids=lambda standard: standard.derive.__name__
)
def test_standard_rule_returns_expected_values(spark, standard):
    cases = RULE_CASES[standard.derive.__name__]
    raw_df = table(
        spark,
        "raw_inspections",
        [dict(zip(standard.reads, as_tuple(inputs))) for inputs in cases],
    )
    result_df = standard(raw_df).select(*standard.stages(spark).results)
    assert result_df.collect() == [as_tuple(value) for value in cases.values()]


def test_each_row_gets_first_matching_status(story):
    statuses = dict(
        collect_sorted_rows(
            Cleaning(story).fates().filter("fate != 'kept'"), "src_ord", "fate"
        )
    )
    reject_reasons = {
        5: "invalid_camis",
        6: "invalid_inspection_date",
        8: "future_inspection_date",
        10: "invalid_camis",
    }
    assert statuses == {2: "duplicate", **reject_reasons}


def test_rejects_timestamps_after_load_date_midnight_as_future(spark):
    timestamps = ["2026-09-01T00:00:00", "2026-09-01T00:00:00.000001"]
    raw_df = table(
        spark,
        "raw_inspections",
        [{"camis": "1", "inspection_date": timestamp} for timestamp in timestamps],
    )
    assert collect_sorted_rows(Cleaning(raw_df).fates(), "src_ord", "fate") == [
        (0, "kept"),
        (1, "future_inspection_date"),
    ]


def test_fills_nulls_from_later_and_rejected_rows_but_not_across_null_ids(story):
    pipeline = Cleaning(story)
    filled_rows = collect_sorted_rows(
        pipeline.kept.filter("src_ord IN (0, 3, 7)"), "src_ord", "dba", "zipcode"
    )
    assert filled_rows == [
        (0, "JOE'S", "10451"),
        (3, "JOES II", "11101"),
        (7, "DELI", "11101"),
    ]
    assert collect_sorted_rows(pipeline.rejected.filter("camis IS NULL"), "dba") == [
        (None,),
        ("CAFE",),
    ]


def test_accepts_missing_optional_fields_padded_names_and_non_string_types(story):
    raw_df = (
        story.drop(*OPTIONAL_FIELDS)
        .withColumn("score", F.expr("int(score)"))
        .withColumnRenamed("dba", " DBA\t")
    )
    valid_df = Cleaning(raw_df).kept.filter("src_ord = 3")
    assert collect_sorted_rows(
        valid_df, "dba", "score", "grade_date", *GEOGRAPHY_CODES
    ) == [("JOES II", 5.0, *[None] * 7)]


def test_colliding_column_names_fail(story):
    with pytest.raises(ValueError, match="collide.*camis"):
        Cleaning(story.withColumn("Camis ", F.lit("1")))


@pytest.mark.parametrize(
    ("extra", "distinct"),
    [("src_ord", 11), ("array(src_ord)", 10), ("map(1, src_ord)", 10)],
)
def test_deduplication_compares_unknown_fields_unless_nested(story, extra, distinct):
    assert (
        Cleaning(story.withColumn("new.field", F.expr(extra)), only=[]).distinct.count()
        == distinct
    )


def test_custom_rules_receive_output_of_earlier_rules(story):
    @rule(dba=trim)
    def extract_initial(dba):
        return {"initial": dba.substr(1, 1)}

    def repeat_initial(df):
        return df.withColumn("initial", F.repeat("initial", 2))

    valid_df = Cleaning(
        story, [*rules.STANDARD_RULES, extract_initial, repeat_initial]
    ).kept
    assert collect_sorted_rows(valid_df.filter("src_ord = 1"), "initial") == [("JJ",)]


def test_step_that_drops_rows_fails_reconciliation(story):
    with pytest.raises(ConstraintError, match="'raw_rows': 11.*'kept_rows': 5"):
        model.transform(
            story, [*rules.STANDARD_RULES, lambda df: df.filter("src_ord != 3")]
        )


def test_duplicate_key_fails_uniqueness_check(story):
    tables = model.star_tables(story)
    tables["fct_inspection"] = tables["fct_inspection"].union(
        tables["fct_inspection"].filter("is_uninspected")
    )
    with pytest.raises(ConstraintError, match="inspection_grain"):
        model.StarSchema(tables, reconciliation=None, audit=None).require_unique_keys()


def test_strict_id_check_raises_on_null_and_invalid_ids(story):
    quality.require_strict_ids(story.filter("src_ord < 5"))
    with pytest.raises(ConstraintError, match="'null_ids': 1.*'failing_ids': 2"):
        quality.require_strict_ids(story)


def test_every_quality_check_fails_on_invalid_data(story):
    invalid_exprs = {
        "camis": "string(NULL)",
        "zipcode": "'1'",
        "phone": "'1'",
        "boro": "' '",
        "grade": "'G'",
        "score": "-1",
    }
    invalid_exprs |= {
        "critical_flag": "'x'",
        "latitude": "0",
        "longitude": "0",
        "load_date": "DATE '1899-01-01'",
    }
    invalid_exprs |= {"inspection_date": "TIMESTAMP_NTZ '1900-06-01'"}
    invalid_df = Cleaning(story).every_row.withColumns(
        {name: F.expr(expr) for name, expr in invalid_exprs.items()}
    )
    assert (
        collect_sorted_rows(quality.run_quality_suite(invalid_df), "status")
        == [("FAIL",)] * 14
    )
