"""Build the star schema from routed records: the restaurant dimension, two fact tables and the quarantine.

Each builder takes cleaned records with their ``reject_reason`` and preserves ``load_date`` and
``src_ord``, the position of each row's source record. If the input has only a subset of the columns,
the output is limited to that subset.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.functions.parsing import format_time
from scullery.functions.records import row_to_json
from scullery.operators.constraints import KeyRule, check_unique, enforce_constraints
from scullery.operators.groups import first_non_null, first_per_key
from scullery.operators.rules import Step
from scullery.operators.structure import aggregate, filter_without_pushdown
from scullery.plans.cleaning import (
    METADATA_COLUMNS,
    FILLED_FIELDS,
    IS_VALID,
    IS_REJECTED,
    RESTAURANT_KEY,
    Cleaning,
    fill_missing_values,
    reconcile_row_counts,
)
from scullery.plans.rules import STANDARD_RULES
from scullery.schema import (
    COORDINATE_TYPE,
    COORDINATES,
    GRAIN,
    INSPECTION_VALUES,
    RESTAURANT_VALUES,
    VIOLATION_VALUES,
    WAREHOUSE,
)
from scullery.session import run_concurrently, scale_tasks_for
from scullery.sources.storage import with_scaled_tasks, materialize

# The raw fields, besides id and date, from which each fact table is built.
INSPECTION_SOURCE_FIELDS = ("inspection_type", "action", "score", "grade", "grade_date")
VIOLATION_SOURCE_FIELDS = (
    "inspection_type",
    "violation_code",
    "violation_description",
    "critical_flag",
)


def restaurants(routed_df: DataFrame) -> DataFrame:
    """Return the latest valid record per restaurant, by inspection date and then source position.

    All values come from that record, including nulls. Nulls in ``FILLED_FIELDS`` are filled in the
    same aggregation, which is why rejected records are read too.
    """
    columns = ["src_ord", *_existing_columns(routed_df, RESTAURANT_VALUES)]
    summary_df = aggregate(
        routed_df,
        RESTAURANT_KEY,
        latest=F.max(F.when(F.expr(IS_VALID), F.struct("inspection_date", *columns))),
        **{
            f"first_{name}": first_non_null(name, "src_ord")
            for name in _existing_columns(routed_df, FILLED_FIELDS)
        },
    )
    overrides = {
        name: f"coalesce(latest.{name}, first_{name}) AS {name}"
        for name in FILLED_FIELDS
    }
    overrides |= {
        name: f"CAST(latest.{name} AS {COORDINATE_TYPE}) AS {name}"
        for name in COORDINATES
    }
    select_exprs = (overrides.get(name, f"latest.{name}") for name in columns)
    return summary_df.filter("latest IS NOT NULL").selectExpr(
        *RESTAURANT_KEY, *select_exprs
    )


def inspections(routed_df: DataFrame) -> DataFrame:
    """Return the first valid record per inspection, including not-yet-inspected placeholders."""
    valid_df = filter_without_pushdown(routed_df, IS_VALID)
    return first_per_key(
        valid_df,
        ["load_date", *GRAIN],
        ["src_ord"],
        _existing_columns(routed_df, INSPECTION_VALUES),
    )


def violations(routed_df: DataFrame) -> DataFrame:
    """Return one row per valid record with a violation code, keeping duplicates introduced by cleaning."""
    violations_df = filter_without_pushdown(
        routed_df, f"{IS_VALID} AND violation_code IS NOT NULL"
    )
    return violations_df.select(
        *METADATA_COLUMNS, *GRAIN, *_existing_columns(routed_df, VIOLATION_VALUES)
    )


def quarantine(rejected_df: DataFrame) -> DataFrame:
    """Build quarantine rows with the reject reason and all fields serialized as JSON in ``raw_record``."""
    payload = row_to_json(
        c for c in rejected_df.columns if c not in (*METADATA_COLUMNS, "copies")
    )
    return rejected_df.select(
        *METADATA_COLUMNS,
        "camis",
        "dba",
        format_time(F.col("inspection_date")).alias("inspection_date"),
        "reject_reason",
        payload.alias("raw_record"),
    )


def restaurants_of(raw: DataFrame) -> DataFrame:
    """Build the restaurant dimension from raw snapshots, shuffling only the required columns."""
    return with_scaled_tasks(
        restaurants(Cleaning(raw, only=RESTAURANT_VALUES).routed),
        raw.count(),
        "restaurants",
    )


def inspections_of(raw: DataFrame) -> DataFrame:
    """Build inspections from raw snapshots. Deduplication is skipped, as a duplicate is never first in its grain."""
    return with_scaled_tasks(
        inspections(Cleaning(raw, only=INSPECTION_SOURCE_FIELDS).every_row),
        raw.count(),
        "inspections",
    )


def build_daily_inspections(raw: DataFrame) -> DataFrame:
    """Build inspections from raw snapshots at the warehouse's daily grain, keeping the first record per key."""
    daily_df = truncate_dates(Cleaning(raw, only=INSPECTION_SOURCE_FIELDS).every_row)
    return with_scaled_tasks(inspections(daily_df), raw.count(), "inspections")


def violations_of(raw: DataFrame) -> DataFrame:
    """Build violations from raw snapshots, shuffling only the required columns."""
    return violations(Cleaning(raw, only=VIOLATION_SOURCE_FIELDS).routed)


def star_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """Return the four tables keyed by name, each with its own query plan. For repeated reads, use ``transform``."""
    builders = (
        restaurants_of,
        inspections_of,
        violations_of,
        lambda df: quarantine(Cleaning(df).rejected),
    )
    tables = run_concurrently(
        raw.sparkSession, *(partial(build, raw) for build in builders)
    )
    return dict(zip(WAREHOUSE, tables, strict=True))


def truncate_dates(df: DataFrame) -> DataFrame:
    """Truncate inspection and grade timestamps to dates, matching the warehouse schema."""
    date_columns = [
        name for name in ("inspection_date", "grade_date") if name in df.columns
    ]
    return df.withColumns({name: F.to_date(name) for name in date_columns})


@dataclass(frozen=True)
class StarSchema:
    """The four modelled tables keyed by name, the row count reconciliation and the audited records.

    ``records`` is the audited record count, an upper bound on each table's row count.
    """

    tables: dict[str, DataFrame]
    reconciliation: DataFrame
    audit: DataFrame
    records: int = 0

    def require_unique_keys(self) -> None:
        """Raise ``ConstraintError`` if a snapshot has duplicate restaurant or inspection keys."""
        key_rules = [
            KeyRule(
                "dim_restaurant",
                "restaurant_key",
                self.tables["dim_restaurant"].select(*RESTAURANT_KEY),
            ),
            KeyRule(
                "fct_inspection",
                "inspection_grain",
                self.tables["fct_inspection"].select("load_date", *GRAIN),
            ),
        ]
        with scale_tasks_for(self.tables["fct_inspection"].sparkSession, self.records):
            enforce_constraints(check_unique(key_rules, ["load_date"]))


def transform(
    raw: DataFrame,
    rules: Sequence[Step] = STANDARD_RULES,
    *,
    keep_originals: bool = False,
) -> StarSchema:
    """Clean and model raw snapshots. Raises ``ConstraintError`` if row counts do not reconcile.

    The full-record shuffle and all text cleaning run once, and are materialized to a scratch table from
    which each output reads only the columns it needs. Outputs that are more than a filter on it are
    materialized too, since validation, id assignment and loading all read them.
    """
    pipeline = Cleaning(raw, rules, keep_originals=keep_originals)
    audit_df = materialize(pipeline.audited, "routed")
    routed_df = audit_df.drop("_lost")
    record_count = audit_df.count()
    reconciliation_df = reconcile_row_counts(pipeline.flat, routed_df)
    with scale_tasks_for(raw.sparkSession, record_count):
        restaurants_df, inspections_df, quarantine_df, _ = run_concurrently(
            raw.sparkSession,
            lambda: materialize(restaurants(routed_df), "restaurants"),
            lambda: materialize(inspections(routed_df), "inspections"),
            lambda: materialize(
                quarantine(
                    fill_missing_values(routed_df.filter(IS_REJECTED), routed_df)
                ),
                "quarantine",
            ),
            lambda: enforce_constraints(reconciliation_df, "NOT balanced"),
        )
    tables = dict(
        zip(
            WAREHOUSE,
            (restaurants_df, inspections_df, violations(routed_df), quarantine_df),
            strict=True,
        )
    )
    return StarSchema(tables, reconciliation_df, audit_df, record_count)


def _existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in df.columns]
