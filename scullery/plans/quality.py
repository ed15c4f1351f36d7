"""Data quality checks for snapshots and staged loads.

Each check returns a report. To fail a run on a violation, pass the report to ``enforce_constraints``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.functions.records import any_of, to_bitmask
from scullery.functions.text import is_blank, matches, trim
from scullery.operators.constraints import (
    KeyRule,
    check_ids,
    check_foreign_key,
    check_rows,
    check_unique,
    enforce_constraints,
)
from scullery.operators.structure import (
    aggregate,
    aggregate_long,
    drop_exact_duplicates,
    filter_without_pushdown,
    stack,
)
from scullery.plans import model, rules
from scullery.plans.cleaning import IS_FUTURE, IS_VALID, Cleaning
from scullery.schema import (
    BOROUGHS,
    CLEAN_FIELDS,
    CRITICAL_FLAGS,
    GRADES,
    GRAIN,
    WAREHOUSE,
)
from scullery.sources.storage import with_scaled_tasks, materialize

Tables = Mapping[str, DataFrame]


def check_unique_keys(tables: Tables, group_keys: Sequence[str] = ()) -> DataFrame:
    """Check for duplicate restaurant ids, and duplicate inspection keys at both timestamp and daily grain."""
    inspection_keys_df = tables["fct_inspection"].select(*group_keys, *GRAIN)
    key_rules = [
        KeyRule(
            "dim_restaurant",
            "restaurant_key",
            tables["dim_restaurant"].select(*group_keys, "camis"),
        ),
        KeyRule("fct_inspection", "inspection_grain", inspection_keys_df),
        KeyRule(
            "fct_inspection",
            "inspection_day_grain",
            model.truncate_dates(inspection_keys_df),
        ),
    ]
    return _with_passed_flag(check_unique(key_rules, group_keys).drop("table_name"))


def check_surrogate_keys(tables: Tables) -> DataFrame:
    """Check each table with a surrogate key for null or duplicate ids. Gaps in the sequence are allowed."""
    ids_by_table = {
        name: df.select(id_column)
        for name, df in tables.items()
        if (id_column := WAREHOUSE[name].id_column)
    }
    return _with_passed_flag(check_ids(ids_by_table))


def value_constraints(
    tables: Tables, position_column: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Check rows against the named constraints on scores, grades and critical flags."""
    value_rules = [rule for name in tables for rule in WAREHOUSE[name].value_rules()]
    report_df = check_rows(tables, value_rules, position_column, group_keys).drop(
        "table_name", "column_name"
    )
    return _with_passed_flag(
        report_df.withColumnRenamed("first_position", f"first_{position_column}")
    )


def check_column_limits(
    tables: Tables, position_column: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Check values against each column's nullability, maximum length and precision."""
    column_rules = [
        rule
        for name, df in tables.items()
        for rule in WAREHOUSE[name].column_rules(df.columns)
    ]
    return _with_passed_flag(
        check_rows(tables, column_rules, position_column, group_keys).drop(
            "first_position"
        )
    )


def foreign_keys(tables: Tables, group_keys: Sequence[str] = ()) -> DataFrame:
    """Check for fact rows whose restaurant is missing from the dimension."""
    fact_tables = {
        name: df
        for name, df in tables.items()
        if WAREHOUSE[name].parent == "dim_restaurant"
    }
    return _with_passed_flag(
        check_foreign_key(fact_tables, tables["dim_restaurant"], "camis", group_keys)
    )


def find_constraint_violations(
    tables: Tables, position_column: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return every warehouse constraint that a load violates, with its number of ``violations``.

    Values are checked before casting, which would hide an overflow. Keys are checked after
    casting, since two timestamps on the same day become the same date.
    """
    row_rules, key_rules = [], []
    for name, df in tables.items():
        table = WAREHOUSE[name]
        row_rules += table.column_rules(df.columns) + table.value_rules()
        for rule_name, key_columns in table.unique.items():
            key_rules.append(
                KeyRule(
                    name, rule_name, table.conform(df.select(*group_keys, *key_columns))
                )
            )
    reports = [
        check_rows(tables, row_rules, position_column, group_keys),
        check_unique(key_rules, group_keys),
        foreign_keys(tables, group_keys).withColumns(
            {"column_name": F.lit("camis"), "rule_name": F.lit("foreign_key")}
        ),
    ]
    return (
        stack(reports)
        .filter("violations > 0")
        .select(*group_keys, "table_name", "column_name", "rule_name", "violations")
    )


def _with_passed_flag(report_df: DataFrame) -> DataFrame:
    return report_df.withColumn("passed", F.expr("violations = 0"))


def check_strict_ids(df: DataFrame) -> DataFrame:
    """Check that every raw id in each snapshot contains only digits. A missing id also fails."""
    counts_df = aggregate(
        df,
        ["load_date"],
        checked_rows=F.count("*"),
        null_ids=F.count_if(is_blank("camis")),
        digit_ids=F.count_if(matches(trim("camis"), rules.PERMIT_ID_PATTERN)),
    )
    return counts_df.selectExpr(
        "*",
        "checked_rows - digit_ids AS failing_ids",
        "checked_rows = digit_ids AS passed",
    )


def require_strict_ids(df: DataFrame) -> None:
    """Raise ``ConstraintError`` on any invalid id, for runs that should fail fast rather than quarantine."""
    enforce_constraints(check_strict_ids(df), "NOT passed")


def run_quality_suite(cleaned_df: DataFrame) -> DataFrame:
    """Check cleaned and filled records in a single pass, reporting PASS or FAIL per snapshot and check."""
    failure_conditions = _failure_conditions(
        [
            name
            for name, dtype in cleaned_df.dtypes
            if dtype == "string" and name in CLEAN_FIELDS
        ]
    )
    # Adding zero normalizes a score of -0.0 to 0.0.
    normalized_df = cleaned_df.select("load_date", "src_ord", *CLEAN_FIELDS).withColumn(
        "score", F.col("score") + 0.0
    )
    flagged_df = drop_exact_duplicates(
        normalized_df.withColumn("faults", to_bitmask(failure_conditions.values())),
        "src_ord",
        CLEAN_FIELDS,
    )
    failure_counts = {
        name: F.expr(f"sum(bit_get(faults, {bit}) * copies)")
        for bit, name in enumerate(failure_conditions)
    }
    failure_counts["no_duplicates"] = F.expr("sum(copies - 1)")
    report_df = aggregate_long(
        flagged_df, ["load_date"], failure_counts, "check_name", "failing_rows"
    )
    return report_df.withColumn(
        "status", F.expr("if(failing_rows = 0, 'PASS', 'FAIL')")
    )


def _failure_conditions(string_columns: Sequence[str]) -> dict[str, Column]:
    def is_malformed(name: str, pattern: str) -> Column:
        return F.isnotnull(name) & ~matches(name, pattern)

    return {
        "camis_not_null": F.isnull("camis"),
        "camis_digits": ~matches("camis", rules.PERMIT_ID_PATTERN),
        "boro_allowed": F.expr(f"boro NOT IN {BOROUGHS}"),
        "zipcode_five_digits": is_malformed("zipcode", rules.ZIPCODE_PATTERN),
        "phone_formatted": is_malformed("phone", "[0-9]{3}-[0-9]{3}-[0-9]{4}"),
        "no_1900_dates": F.expr("year(inspection_date) = 1900"),
        "no_future_dates": F.expr(IS_FUTURE),
        "score_non_negative": F.expr("score < 0"),
        "grade_allowed": F.expr(f"grade NOT IN {GRADES}"),
        "critical_flag_allowed": F.expr(f"critical_flag NOT IN {CRITICAL_FLAGS}"),
        "latitude_in_range": ~F.col("latitude").between(*rules.LATITUDE_RANGE),
        "longitude_in_range": ~F.col("longitude").between(*rules.LONGITUDE_RANGE),
        "no_blank_strings": any_of(
            F.rlike(name, F.lit(r"(?U)\A\s*\z")) for name in string_columns
        ),
    }


def grain_conflicts(
    raw: DataFrame, columns: Sequence[str] = ("score", "grade", "action")
) -> DataFrame:
    """Return inspections whose valid records conflict on any of ``columns``. Null counts as a distinct value."""
    inspection_key = ["load_date", *GRAIN]
    valid_df = filter_without_pushdown(
        Cleaning(raw, only=["inspection_type", *columns]).routed, IS_VALID
    )
    variants_df = aggregate(
        valid_df, [*inspection_key, *columns], size=F.count("*"), first=F.min("src_ord")
    )
    distinct_counts = {
        f"{name}_values": F.count_distinct(F.struct(name)) for name in columns
    }
    return (
        aggregate(
            variants_df,
            inspection_key,
            first_src_ord=F.min("first"),
            row_count=F.sum("size"),
            **distinct_counts,
        )
        .filter(" OR ".join(f"{name} > 1" for name in distinct_counts))
        .select("load_date", "first_src_ord", *GRAIN, "row_count", *distinct_counts)
    )


def check_load_readiness(raw: DataFrame) -> DataFrame:
    """Report each snapshot's four table row counts and the constraint violations that would block its load.

    Only five constraints are checked, since cleaning guarantees the rest.
    """

    def count_failures(table: str, column: str, rule: str) -> Column:
        return F.count_if(WAREHOUSE[table][column].faults()[rule])

    pipeline = Cleaning(
        raw, only=["building", "inspection_type", "score", "violation_code"]
    )
    routed_df = materialize(pipeline.routed, "routed")
    snapshot_key = ["load_date"]
    inspection_counts_df = aggregate(
        model.truncate_dates(model.inspections(routed_df)),
        [*snapshot_key, *GRAIN],
        inspections=F.count("*"),
        oversize_scores=count_failures("fct_inspection", "score", "precision"),
        clashing_inspections=F.count("*") - 1,
    )
    restaurant_counts_df = aggregate(
        model.restaurants(routed_df),
        snapshot_key,
        restaurants=F.count("*"),
        overlong_ids=count_failures("dim_restaurant", "camis", "max_length"),
        overlong_buildings=count_failures("dim_restaurant", "building", "max_length"),
    )
    violation_counts_df = aggregate(
        model.violations(routed_df),
        snapshot_key,
        violations=F.count("*"),
        overlong_codes=count_failures("fct_violation", "violation_code", "max_length"),
    )
    reject_counts_df = aggregate(
        routed_df, snapshot_key, quarantined=F.count("reject_reason")
    )
    count_columns = ["restaurants", "inspections", "violations", "quarantined"]
    failure_columns = [
        "overlong_ids",
        "overlong_buildings",
        "overlong_codes",
        "oversize_scores",
        "clashing_inspections",
    ]
    totals = {
        name: F.zeroifnull(F.sum(name)) for name in count_columns + failure_columns
    }
    report_df = aggregate(
        stack(
            [
                restaurant_counts_df,
                inspection_counts_df,
                violation_counts_df,
                reject_counts_df,
            ]
        ),
        snapshot_key,
        **totals,
    )
    return with_scaled_tasks(report_df, routed_df.count(), "loadability").withColumn(
        "loadable", F.greatest(*failure_columns) == 0
    )
