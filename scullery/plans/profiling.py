"""Profile the effects of cleaning on each snapshot."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.functions.numbers import percentage
from scullery.functions.parsing import parse_number
from scullery.functions.records import to_bitmask
from scullery.functions.text import is_blank
from scullery.operators.groups import top_per_key
from scullery.operators.rules import Rule
from scullery.operators.structure import (
    aggregate,
    aggregate_long,
    drop_exact_duplicates,
    stack,
)
from scullery.plans.cleaning import (
    AUDITED_FIELDS,
    FILLED_FIELDS,
    IS_FUTURE,
    IS_VALID,
    IS_REJECTED,
    REJECT_REASONS,
    RESTAURANT_KEY,
    Cleaning,
    flatten,
)
from scullery.plans.model import StarSchema
from scullery.schema import CLEAN_FIELDS, COORDINATES, SECONDARY_DATES, TEXT_FIELDS
from scullery.sources.storage import with_scaled_tasks

# Maps each metric to the SQL predicate that selects the audited records it counts.
_RULE_EFFECTS = {
    "ids_nulled": "NOT blank_id",
    "ids_null": "camis IS NULL",
    "names_filled": "dba IS NULL",
    "names_null": "dba IS NULL",
    "boros_nulled": "_lost.boro IS NOT NULL",
    "zipcodes_nulled": "_lost.zipcode IS NOT NULL",
    "coordinates_nulled": "latitude IS NULL",
    "phones_null": "phone IS NULL",
    "dates_uninspected": "is_uninspected",
    "dates_unparseable": "_lost.inspection_date IS NOT NULL AND NOT is_uninspected",
    "dates_future": IS_FUTURE,
    "closures": "is_closed",
    "scores_negative": "signed_score < 0",
    "grades_nulled": "_lost.grade IS NOT NULL",
    "grade_dates_failed": "_lost.grade_date IS NOT NULL",
    "grade_dates_missing": "grade_date IS NULL AND _lost.grade_date IS NULL",
    "record_dates_failed": "_lost.record_date IS NOT NULL",
    "record_dates_missing": "record_date IS NULL AND _lost.record_date IS NULL",
}
_OUTCOME_CONDITIONS = {"kept_rows": IS_VALID} | {
    reason: f"reject_reason = '{reason}'" for reason in REJECT_REASONS
}
_INCOMPLETE_VIOLATIONS = {
    "neither_rows": "violation_code IS NULL AND violation_description IS NULL",
    "code_only_rows": "violation_code IS NOT NULL AND violation_description IS NULL",
    "description_only_rows": "violation_code IS NULL AND violation_description IS NOT NULL",
}


def rule_preview(raw: DataFrame, rule: Rule) -> DataFrame:
    """Return each record before and after one rule: its inputs as ``raw_<field>``, followed by its outputs."""
    pipeline = Cleaning(raw)
    cleaned_df = pipeline.clean(pipeline.flat, keep_raw=list(rule.reads))
    output_columns = rule.stages(raw.sparkSession).results
    if fill_columns := [name for name in output_columns if name in FILLED_FIELDS]:
        cleaned_df = pipeline.fill(cleaned_df, fill_columns)
    return cleaned_df.select(
        "src_ord", *(f"raw_{name}" for name in rule.reads), *output_columns
    )


def cleaning_metrics(raw: DataFrame) -> DataFrame:
    """Count the distinct records affected by each cleaning rule per snapshot, in a single pass."""
    audit_df = Cleaning(
        raw, only=[*AUDITED_FIELDS, "dba", "phone", "action", *COORDINATES]
    ).audited
    return aggregate(
        _effects_per_restaurant(audit_df, _RULE_EFFECTS),
        ["load_date"],
        **_effect_totals(_RULE_EFFECTS),
    )


def run_counts(audit_df: DataFrame) -> DataFrame:
    """Summarize a load in one row, with counts of record outcomes, rule effects and incomplete violations."""
    conditions = _OUTCOME_CONDITIONS | _RULE_EFFECTS | _INCOMPLETE_VIOLATIONS
    totals = {
        "raw_rows": F.sum("copies"),
        "duplicate_rows": F.expr("sum(copies - records)"),
    }
    totals |= _effect_totals(conditions)
    return aggregate(
        _effects_per_restaurant(audit_df, conditions), [], **totals
    ).fillna(0)


def _effects_per_restaurant(
    audit_df: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    derived_columns = {
        "blank_id": is_blank("_lost.camis"),
        "signed_score": parse_number("_lost.score"),
    }
    return _count_per_restaurant(audit_df.withColumns(derived_columns), conditions)


def _effect_totals(conditions: Mapping[str, str]) -> dict[str, Column]:
    dba_totals = {
        "names_filled": F.sum("names_null") - _count_unfillable("names_null"),
        "names_null": _count_unfillable("names_null"),
    }
    return {name: F.sum(name) for name in conditions} | dba_totals


def null_rates(raw: DataFrame) -> DataFrame:
    """Return the null rate per snapshot and cleaned column after filling missing values, highest first."""
    flagged_df = Cleaning(raw).marked(
        {"nulls": to_bitmask(map(F.isnull, CLEAN_FIELDS))}
    )
    null_conditions = {
        f"no_{name}": f"bit_get(nulls, {bit}) = 1"
        for bit, name in enumerate(CLEAN_FIELDS)
    }
    null_counts_df = _count_per_restaurant(flagged_df, null_conditions)
    row_count = F.sum("records").alias("row_count")
    counts = {}
    for name in CLEAN_FIELDS:
        agg_func = _count_unfillable if name in FILLED_FIELDS else F.sum
        counts[name] = F.struct(row_count, agg_func(f"no_{name}").alias("null_rows"))
    return (
        with_scaled_tasks(
            aggregate_long(
                null_counts_df, ["load_date"], counts, "column_name", "counts"
            ),
            raw.count(),
            "nulls",
        )
        .select("load_date", "column_name", "counts.*")
        .withColumn("pct_null", percentage("null_rows", "row_count", half_even=True))
        .orderBy("load_date", F.desc("pct_null"), "column_name")
    )


def _count_per_restaurant(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    counts = {
        name: F.expr(f"count_if({condition})") for name, condition in conditions.items()
    }
    return aggregate(
        df, RESTAURANT_KEY, records=F.count("*"), copies=F.sum("copies"), **counts
    )


def _count_unfillable(gaps: str) -> Column:
    """Count unfillable nulls from the per-restaurant null counts in column ``gaps``, without running the fill."""
    return F.expr(f"sum(if(camis IS NULL OR {gaps} = records, {gaps}, 0))")


def reject_reasons(raw: DataFrame) -> DataFrame:
    """Count rejected records per snapshot and reason, most frequent first."""
    rejected_df = Cleaning(raw, only=[]).routed.filter(IS_REJECTED)
    counts_df = aggregate(
        rejected_df, ["load_date", "reject_reason"], row_count=F.count("*")
    )
    return counts_df.orderBy("load_date", F.desc("row_count"), "reject_reason")


def unparseable_times(raw: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent unparseable raw grade and record dates per snapshot."""
    return top_nullified_values(
        Cleaning(raw, only=SECONDARY_DATES).audited, limit=limit
    )


def top_nullified_values(
    audit_df: DataFrame, columns: Sequence[str] = SECONDARY_DATES, limit: int = 5
) -> DataFrame:
    """Return the most frequent raw values that cleaning set to null, per snapshot and column."""
    nullified_df = (
        audit_df.select("load_date", *(f"_lost.{name}" for name in columns))
        .filter(F.coalesce(*columns).isNotNull())
        .unpivot("load_date", list(columns), "column_name", "raw_value")
        .filter("raw_value IS NOT NULL")
    )
    group_keys = ["load_date", "column_name"]
    counts_df = aggregate(
        nullified_df, [*group_keys, "raw_value"], row_count=F.count("*")
    )
    ranked_df = top_per_key(
        counts_df, group_keys, [F.desc("row_count"), "raw_value"], limit, "value_rank"
    )
    return ranked_df.select(*group_keys, "value_rank", "raw_value", "row_count")


def violation_completeness(raw: DataFrame) -> DataFrame:
    """Count distinct records per snapshot with a violation code, a description, both or neither."""
    presence_flags = {
        "has_code": ~is_blank("violation_code"),
        "has_description": ~is_blank("violation_description"),
    }
    has_code, has_description = map(F.col, presence_flags)
    return aggregate(
        drop_exact_duplicates(
            flatten(raw).withColumns(presence_flags), "src_ord", discard=TEXT_FIELDS
        ),
        ["load_date"],
        neither_rows=F.count_if(~has_code & ~has_description),
        code_only_rows=F.count_if(has_code & ~has_description),
        description_only_rows=F.count_if(~has_code & has_description),
        both_rows=F.count_if(has_code & has_description),
    )


def run_summary(raw: DataFrame, star: StarSchema) -> DataFrame:
    """Return one row per transformed snapshot with its reconciliation and the row count of each table."""
    inspections_df = star.tables["fct_inspection"]
    flags_df = stack(
        [
            flatten(raw).selectExpr("load_date", "camis IS NULL AS null_raw_ids"),
            star.tables["dim_restaurant"].selectExpr(
                "load_date", "true AS restaurant_rows"
            ),
            star.tables["fct_violation"].selectExpr(
                "load_date", "true AS violation_rows"
            ),
            star.tables["quarantine"].selectExpr(
                "load_date", "true AS quarantine_rows"
            ),
            inspections_df.selectExpr(
                "load_date",
                "true AS inspection_rows",
                "is_uninspected AS uninspected_inspections",
                "inspection_date IS NULL AS undated_inspections",
            ),
        ]
    )
    counts_df = aggregate(
        flags_df,
        ["load_date"],
        **{name: F.count_if(name) for name in flags_df.columns[1:]},
    )
    return star.reconciliation.join(counts_df, "load_date").select(
        "load_date",
        "raw_rows",
        "null_raw_ids",
        "duplicate_rows",
        "quarantine_rows",
        "kept_rows",
        "restaurant_rows",
        "inspection_rows",
        "violation_rows",
        "uninspected_inspections",
        "undated_inspections",
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return stack(
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
        )
        for name, df in tables.items()
    )
