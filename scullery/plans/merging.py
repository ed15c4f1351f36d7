"""Incrementally merge a snapshot into the warehouse, and measure drift between the two.

Stored facts older than the lookback window cannot match, so their monthly partitions are pruned. Only
changed partitions are rewritten. Merging the same snapshot again is idempotent, including surrogate keys.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scullery.functions.records import row_to_json
from scullery.operators.changes import ChangeLabels, diff_by_key, has_differences
from scullery.operators.constraints import (
    KeyRule,
    Table,
    check_unique,
    enforce_constraints,
)
from scullery.operators.groups import first_per_key
from scullery.operators.joins import salted_join
from scullery.operators.numbering import number_rows
from scullery.operators.structure import aggregate, stack
from scullery.plans import quality
from scullery.plans.loading import stamp, verify_counts
from scullery.plans.model import truncate_dates
from scullery.plans.refresh import LoadOptions
from scullery.schema import (
    DIM_RESTAURANT,
    FCT_INSPECTION,
    FCT_VIOLATION,
    GRAIN,
    INSPECTION_VALUES,
    QUARANTINE,
    RESTAURANT_VALUES,
    VIOLATION_VALUES,
)
from scullery.session import run_concurrently, scale_tasks_for
from scullery.sources.storage import materialize, temporary_tables
from scullery.sources.store import Draft, TableStore, Tag, Version

LOOKBACK_DAYS = 90

_IS_CHANGE = "change_type IN ('inserted', 'updated')"
_IS_NEW = "change_type = 'inserted'"


class ChangeCounts(NamedTuple):
    """The number of rows a merge inserts, updates and deletes in a table."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


@dataclass(frozen=True)
class Lookback:
    """The lookback window of a merge: facts with a null date or a date on or after ``first_day``."""

    first_day: date = date.min

    @classmethod
    def of(cls, version: Version, days: int = LOOKBACK_DAYS) -> "Lookback":
        """Anchor the window on the latest stored inspection date, since export time does not indicate changes."""
        max_date = version.greatest(FCT_INSPECTION.name, "inspection_date")
        return (
            cls(
                max(date.fromisoformat(max_date), date.min + timedelta(days))
                - timedelta(days)
            )
            if max_date
            else cls()
        )

    @property
    def condition(self) -> str:
        return f"inspection_date IS NULL OR inspection_date >= DATE '{self.first_day}'"

    def read(self, version: Version, table: Table) -> DataFrame:
        """Read a fact table's rows within the window. The null-date partition sorts after every month."""
        return version.read(
            table.name, lambda month: month >= self.first_day.isoformat()[:7]
        ).filter(self.condition)


@dataclass(frozen=True)
class Merge:
    """Replacement ``rows``, each with a ``change_type``, for the stored rows matching the SQL predicate ``scope``.

    ``touched`` holds the partitions to rewrite, and is empty if the table's data would stay the same.
    """

    table: Table
    rows: DataFrame
    changes: ChangeCounts
    touched: Collection[str]
    scope: str = "true"

    def whole_table(self, target_df: DataFrame) -> DataFrame:
        """Return the full table after the merge, including rows outside ``scope``."""
        out_of_scope_df = target_df.filter(f"NOT ({self.scope})")
        return self.rows.unionByName(
            out_of_scope_df.withColumn("change_type", F.lit("unchanged"))
        )


def merge_restaurants(
    version: Version, source_df: DataFrame, loaded_at: datetime | None = None
) -> Merge:
    """Upsert restaurants. Those missing from the source are retained because existing facts reference them."""
    table = DIM_RESTAURANT
    labels = ChangeLabels("retained", "inserted", "updated", "unchanged")
    incoming_df = _prepare_source(source_df, table, loaded_at)
    diff_df = diff_by_key(
        version.read(table.name), incoming_df, ["camis"], RESTAURANT_VALUES, labels
    )
    merged_df = materialize(
        _apply_source_values(diff_df).select(*table.columns, "change_type"), "merged"
    )
    return Merge(table, merged_df, *_count_changes(merged_df, table))


def merge_inspections(
    version: Version,
    source_df: DataFrame,
    lookback: Lookback,
    loaded_at: datetime | None = None,
) -> Merge:
    """Upsert inspections in the lookback window, never deleting. ``source_df`` must be unique per grain and day."""
    table = FCT_INSPECTION
    labels = ChangeLabels("unchanged", "inserted", "updated", "unchanged")
    incoming_df = _prepare_source(
        source_df.filter(lookback.condition), table, loaded_at
    )
    diff_df = diff_by_key(
        lookback.read(version, table), incoming_df, GRAIN, INSPECTION_VALUES, labels
    )
    merged_df = materialize(_apply_source_values(diff_df), "merged")
    result_df = merged_df.filter(f"NOT {_IS_NEW}").unionByName(
        _with_new_ids(merged_df.filter(_IS_NEW), version, table)
    )
    return Merge(
        table,
        result_df.select(*table.columns, "change_type"),
        *_count_changes(merged_df, table),
        lookback.condition,
    )


def replace_violations(
    version: Version,
    valid_df: DataFrame,
    lookback: Lookback,
    loaded_at: datetime | None = None,
) -> Merge:
    """Replace the violations of every inspection in ``valid_df`` that falls within the lookback window.

    Violations have no natural key, so they are deleted and reinserted per inspection. If an inspection no
    longer has violations, its stored ones are deleted. Identical replacements still count as changes.
    """
    table = FCT_VIOLATION
    compare_columns = [*GRAIN, *VIOLATION_VALUES]
    recent_df = materialize(
        truncate_dates(valid_df.select("src_ord", *compare_columns)).filter(
            lookback.condition
        ),
        "recent",
    )
    # Pack the grain columns into a struct to make the join key null-safe.
    join_key = F.struct(*GRAIN).alias("grain")
    delete_keys_df = (
        recent_df.select(join_key)
        .distinct()
        .withColumn("change_type", F.lit("deleted"))
    )
    target_df = salted_join(
        lookback.read(version, table).select("*", join_key),
        delete_keys_df,
        ["grain"],
        ["violation_id"],
        "left",
    )
    target_df = materialize(
        target_df.drop("grain").fillna("unchanged", "change_type"), "stored"
    )
    inserts_df = _prepare_inserts(
        recent_df.filter("violation_code IS NOT NULL"), version, table, loaded_at
    )
    changes, changed_partitions = _count_changes(stack([target_df, inserts_df]), table)
    is_changed = has_differences(
        target_df.filter("change_type = 'deleted'"), inserts_df, compare_columns
    )
    result_df = target_df.filter("change_type != 'deleted'").unionByName(inserts_df)
    return Merge(
        table,
        result_df,
        changes,
        changed_partitions if is_changed else (),
        lookback.condition,
    )


def insert(
    version: Version,
    table: Table,
    source_df: DataFrame,
    loaded_at: datetime | None = None,
) -> Merge:
    """Build an insert-only merge, assigning ids above the stored maximum in ``src_ord`` order."""
    inserts_df = _prepare_inserts(source_df, version, table, loaded_at)
    return Merge(table, inserts_df, *_count_changes(inserts_df, table), scope="false")


def publish_merges(warehouse: TableStore, *merges: Merge, tag: Tag = None) -> Version:
    """Write the merges, verify row counts and publish them atomically. This is a no-op if nothing changed."""
    draft = warehouse.begin()
    pending_merges = [merge for merge in merges if merge.touched]
    if not pending_merges:
        return draft.base
    run_concurrently(
        warehouse.root.spark,
        *(partial(_write, draft, merge) for merge in pending_merges),
    )
    return draft.publish(tag)


def require_sound(version: Version, *merges: Merge) -> None:
    """Raise ``ConstraintError`` if the merges violate a column limit, foreign key or uniqueness constraint.

    Constraint violations already present in the warehouse are ignored.
    """
    changed_rows = {merge.table.name: merge.rows.filter(_IS_CHANGE) for merge in merges}
    merged_tables = {DIM_RESTAURANT.name: version.read(DIM_RESTAURANT.name)} | {
        merge.table.name: merge.rows for merge in merges
    }
    key_rules = [
        _build_key_rule(merge, name, key)
        for merge in merges
        for name, key in merge.table.keys.items()
    ]
    foreign_key_report_df = quality.foreign_keys(
        changed_rows | {DIM_RESTAURANT.name: merged_tables[DIM_RESTAURANT.name]}
    )
    reports = [
        quality.check_column_limits(changed_rows, "camis"),
        foreign_key_report_df.withColumn("rule_name", F.lit("foreign_key")),
        check_unique(key_rules),
    ]
    enforce_constraints(
        stack(reports).select("table_name", "column_name", "rule_name", "violations")
    )


def merge_snapshot(
    warehouse: TableStore,
    raw: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    options: LoadOptions = LoadOptions(),
) -> dict[str, ChangeCounts]:
    """Merge one raw snapshot into all four tables, publish atomically and return the change counts per table.

    Rejected records are appended to the quarantine, unless they are identical to those of the
    previous merge. Raises ``ConstraintError``, and changes nothing, if the merge violates a constraint or
    the snapshot has too many rejects.
    """
    with temporary_tables():
        version = warehouse.current()
        star = options.transform(raw)
        now = datetime.now(UTC)
        enforce_constraints(options.reject_limit(star))
        source_tables = star.tables
        lookback = Lookback.of(version, lookback_days)
        inspections_df = first_per_key(
            truncate_dates(source_tables["fct_inspection"]),
            GRAIN,
            ["src_ord"],
            INSPECTION_VALUES,
        )
        valid_df = stack(
            [truncate_dates(source_tables["fct_violation"]), inspections_df]
        )
        with scale_tasks_for(raw.sparkSession, star.records):
            *merges, quarantine_merge, tag = run_concurrently(
                raw.sparkSession,
                lambda: merge_restaurants(
                    version, source_tables["dim_restaurant"], now
                ),
                lambda: merge_inspections(version, inspections_df, lookback, now),
                lambda: replace_violations(version, valid_df, lookback, now),
                lambda: insert(version, QUARANTINE, source_tables["quarantine"], now),
                lambda: _fingerprint(source_tables["quarantine"]),
            )
            merges.append(
                replace(quarantine_merge, changes=ChangeCounts(), touched=())
                if tag == version.tag
                else quarantine_merge
            )
            require_sound(version, *merges)
            publish_merges(warehouse, *merges, tag=tag)
    return {merge.table.name: merge.changes for merge in merges}


def measure_drift(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Count inspections per month that are target-only, source-only, different or identical."""
    labels = ChangeLabels("only_stored", "only_source", "differing", "agreeing")
    compare_columns = ["action", "score", "grade", "grade_date"]
    # Compare scores as doubles so that values that overflow the warehouse type still differ from null.
    old_df, new_df = (
        df.select(*GRAIN, *compare_columns).withColumn(
            "score", F.expr("round(double(score), 1)")
        )
        for df in (target_df, source_df)
    )
    return aggregate(
        diff_by_key(old_df, new_df, GRAIN, compare_columns, labels),
        [F.trunc("inspection_date", "month").alias("inspection_month")],
        **{name: F.expr(f"count_if(change_type = '{name}')") for name in labels},
    )


def _write(draft: Draft, merge: Merge) -> None:
    """Write one merge, verify the row count of affected partitions and record the id and date high-water marks."""
    table = merge.table
    base_version = draft.base
    is_append_only = merge.scope == "false"
    target_df = base_version.read(table.name, merge.touched.__contains__)
    if table.partition_by and is_append_only:
        draft.replace_partitions(
            table.name, table.arrange(merge.rows), table.partition_by, replaced=()
        )
    elif table.partition_by:
        replacement_df = merge.whole_table(target_df).filter(
            F.expr(table.partition_by).isin(*merge.touched)
        )
        draft.replace_partitions(
            table.name, table.arrange(replacement_df), table.partition_by, merge.touched
        )
    elif is_append_only:
        draft.append(table.name, table.arrange(merge.rows))
    else:
        draft.replace(table.name, table.arrange(merge.whole_table(target_df)))

    written_df = draft.preview().read(table.name, merge.touched.__contains__)
    expected_count = target_df.count() + merge.changes.inserted - merge.changes.deleted
    enforce_constraints(
        verify_counts({table.name: written_df}, {table.name: expected_count}),
        "status != 'OK'",
    )
    high_water_marks = (
        {table.id_column: _max_id(base_version, table) + merge.changes.inserted}
        if table.id_column
        else {}
    )
    if table is FCT_INSPECTION:
        max_date = written_df.agg(F.max("inspection_date").cast("string")).first()[0]
        dates = max_date, base_version.greatest(table.name, "inspection_date")
        high_water_marks["inspection_date"] = max(filter(None, dates), default=None)
    draft.note_greatest(table.name, high_water_marks)


def _build_key_rule(merge: Merge, name: str, key_columns: tuple[str, ...]) -> KeyRule:
    existing_keys_df, new_keys_df = (
        merge.rows.filter(condition).select(*key_columns)
        for condition in (f"NOT {_IS_NEW}", _IS_NEW)
    )
    return KeyRule(
        merge.table.name, name, existing_keys_df.distinct().union(new_keys_df)
    )


def _count_changes(df: DataFrame, table: Table) -> tuple[ChangeCounts, set[str]]:
    """Return the change counts by ``change_type`` and the set of changed partitions."""
    partition = F.expr(table.partition_by or "'all'")
    counts = [
        F.count_if(F.col("change_type") == change_type)
        for change_type in ChangeCounts._fields
    ]
    changed_df = df.filter(F.col("change_type").isin(*ChangeCounts._fields))
    *totals, changed_partitions = changed_df.agg(
        *counts, F.collect_set(partition)
    ).first()
    return ChangeCounts(*totals), set(changed_partitions)


def _fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows."""
    row_count, digest = df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(row_to_json(df.columns)))
    ).first()
    return f"merged {row_count} rejects {digest}"


def _prepare_source(
    source_df: DataFrame, table: Table, loaded_at: datetime | None
) -> DataFrame:
    return stamp(source_df, table, loaded_at).withColumnRenamed(
        "loaded_at", "merged_at"
    )


def _apply_source_values(diff_df: DataFrame) -> DataFrame:
    loaded_at = F.expr(f"if({_IS_CHANGE}, merged_at, loaded_at)")
    resolved_df = diff_df.withColumns(
        {"loaded_at": loaded_at, "new": F.coalesce("new", "old")}
    )
    return resolved_df.select("*", "new.*").drop("old", "new", "merged_at")


def _prepare_inserts(
    source_df: DataFrame, version: Version, table: Table, loaded_at: datetime | None
) -> DataFrame:
    inserts_df = stamp(_with_new_ids(source_df, version, table), table, loaded_at)
    return inserts_df.selectExpr(*table.columns, "'inserted' AS change_type")


def _with_new_ids(df: DataFrame, version: Version, table: Table) -> DataFrame:
    numbered_df = number_rows(df, "src_ord", table.id_column)
    return materialize(
        numbered_df.withColumn(
            table.id_column, F.col(table.id_column) + _max_id(version, table)
        ),
        "added",
    )


def _max_id(version: Version, table: Table) -> int:
    return int(version.greatest(table.name, table.id_column) or 0)
