"""Table definitions and database-style constraint checks.

Parquet does not enforce key, length or check constraints, so each is implemented as a query. A check
covers several tables at once and returns a small report with a ``violations`` column. The report has
one row per rule and per scope value (such as a load number) found in any of the tables.
``enforce_constraints`` raises an error if a report contains violations.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scullery.functions.numbers import overflows_decimal
from scullery.operators.structure import aggregate, stack

_MAX_LISTED_RULES = 100


class RowRule(NamedTuple):
    """A row-level constraint. ``broken`` is true for rows that violate it."""

    table_name: str
    column_name: str | None
    rule_name: str
    broken: Column


class KeyRule(NamedTuple):
    """A uniqueness constraint on ``keys``, a DataFrame containing only the scope and key columns."""

    table_name: str
    rule_name: str
    keys: DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition: its Spark type, constraints and default value for nulls."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    default: object = None

    def conformed(self) -> Column:
        """Cast the column to its declared type, then apply any default. NaN and overflowing numbers cast to null."""
        value = F.expr(f"try_cast({self.name} AS {self.type})")
        return value if self.default is None else F.coalesce(value, F.lit(self.default))

    def faults(self) -> dict[str, Column]:
        """Return the violation condition for each of the column's constraints, keyed by rule name."""
        conditions = {}
        if self.required:
            conditions["not_null"] = F.isnull(self.name)
        if self.max_length is not None:
            conditions["max_length"] = F.length(self.name) > self.max_length
        if self.type.startswith("decimal"):
            conditions["precision"] = overflows_decimal(F.col(self.name), self.type)
        return conditions


@dataclass(frozen=True)
class Table:
    """A table definition: its schema, constraints and storage layout.

    ``id_column`` is a surrogate key assigned by the loader. ``unique`` maps rule names to key columns,
    and ``checks`` maps them to SQL conditions. Every row must reference a row in the ``parent`` table.
    ``partition_by`` is the SQL expression that determines a row's partition directory.
    """

    name: str
    fields: tuple[Field, ...]
    sort_by: tuple[str, ...]
    id_column: str | None = None
    unique: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    parent: str | None = None
    partition_by: str | None = None

    @property
    def keys(self) -> dict[str, tuple[str, ...]]:
        """The columns of each unique key by rule name, with the surrogate key first."""
        return ({"surrogate_key": (self.id_column,)} if self.id_column else {}) | dict(
            self.unique
        )

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast the table columns present in ``df`` to their declared types and apply defaults."""
        input_cols = set(df.columns)
        return df.withColumns(
            {f.name: f.conformed() for f in self.fields if f.name in input_cols}
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Select the table's columns, rebalance to limit files per partition, and sort to enable page skipping."""
        if not self.partition_by:
            return df.select(*self.columns).sortWithinPartitions(*self.sort_by)
        with_partition_df = df.select(
            *self.columns, F.expr(self.partition_by).alias("_partition")
        )
        rebalanced_df = with_partition_df.hint("rebalance", "_partition").drop(
            "_partition"
        )
        return rebalanced_df.sortWithinPartitions(
            F.expr(self.partition_by), *self.sort_by
        )

    def column_rules(self, columns: Sequence[str]) -> list[RowRule]:
        """Return the not-null, length and precision constraints for ``columns``."""
        return [
            RowRule(self.name, f.name, rule_name, is_violation)
            for f in self.fields
            if f.name in columns
            for rule_name, is_violation in f.faults().items()
        ]

    def value_rules(self) -> list[RowRule]:
        """Return the named check constraints. As in SQL, a condition that evaluates to null passes."""
        return [
            RowRule(self.name, None, name, ~F.expr(condition))
            for name, condition in self.checks.items()
        ]


class ConstraintError(ValueError):
    """Raised on constraint violations. ``broken`` holds the first failing report rows; ``total`` counts them all."""

    def __init__(self, failures: Sequence[Row], total: int = 0):
        self.broken = list(failures)
        self.total = max(total, len(failures))
        details = "; ".join(str(row.asDict()) for row in failures)
        super().__init__(
            details
            if self.total == len(failures)
            else f"the first {len(failures)} of {self.total}: {details}"
        )


def enforce_constraints(
    report: DataFrame, failure_condition: str = "violations > 0"
) -> None:
    """Raise ``ConstraintError`` if any row of ``report`` matches ``failure_condition``."""
    failed_df = report.filter(failure_condition)
    if failures := failed_df.orderBy(*report.columns).take(_MAX_LISTED_RULES):
        raise ConstraintError(
            failures, failed_df.count() if len(failures) == _MAX_LISTED_RULES else 0
        )


def check_rows(
    tables: Mapping[str, DataFrame],
    rules: Sequence[RowRule],
    position: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Count the rows that violate each rule and report the ``position`` of the first violation."""
    position_expr = F.col(position)
    flags_by_table, findings = defaultdict(list), []
    for index, rule in enumerate(rules):
        violation_col = f"_offender_{index}"
        flags_by_table[rule.table_name].append(
            F.when(rule.broken, position_expr).alias(violation_col)
        )
        labels = {
            "table_name": rule.table_name,
            "column_name": rule.column_name,
            "rule_name": rule.rule_name,
        }
        findings.append(
            _finding_struct(
                labels,
                violations=F.count(violation_col),
                first_position=F.min(violation_col),
            )
        )
    flagged_df = stack(
        tables[name].select(*scope, *columns)
        for name, columns in flags_by_table.items()
    )
    return _build_report(flagged_df, scope, findings)


def check_unique(rules: Sequence[KeyRule], scope: Sequence[str] = ()) -> DataFrame:
    """Count duplicate keys and their rows beyond the first. Key comparison is null-safe."""
    duplicate_counts, findings = [], []
    for index, (table_name, rule_name, keys_df) in enumerate(rules):
        count_col = f"_surplus_{index}"
        duplicate_counts.append(
            keys_df.groupBy(*keys_df.columns)
            .count()
            .selectExpr(*scope, f"nullif(count - 1, 0) AS {count_col}")
        )
        labels = {"table_name": table_name, "rule_name": rule_name}
        findings.append(
            _finding_struct(
                labels,
                repeated_keys=F.count(count_col),
                violations=F.zeroifnull(F.sum(count_col)),
            )
        )
    return _build_report(stack(duplicate_counts), scope, findings)


def check_ids(ids_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate ids in each single-column DataFrame. Null ids and rows beyond an id's first are violations."""

    def build_table_report(name: str, ids_df: DataFrame) -> DataFrame:
        id_counts = ids_df.toDF("id").groupBy("id").agg(F.count("*").alias("size"))
        return id_counts.select(
            F.lit(name).alias("table_name"),
            F.expr("coalesce(sum(size), 0) AS checked_rows"),
            F.expr("count(id) FILTER (WHERE size > 1) AS repeated_ids"),
            F.expr("min(id) FILTER (WHERE size > 1) AS first_repeated_id"),
            F.expr("coalesce(sum(size), 0) - count(id) AS violations"),
        )

    return stack(
        build_table_report(name, ids_df) for name, ids_df in ids_by_table.items()
    )


def check_foreign_key(
    child_tables: Mapping[str, DataFrame],
    parent_df: DataFrame,
    key_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Count each child table's orphan rows and missing ids: non-null ``key_col`` values not in ``parent_df``.

    Uses a single aggregation by id instead of joins, so hot ids are partially aggregated before the shuffle.
    """
    tables = {"_parent": parent_df, **child_tables}
    all_ids = stack(
        df.select(*scope, key_col, F.lit(True).alias(name))
        for name, df in tables.items()
    )
    id_counts = aggregate(
        all_ids, [*scope, key_col], **{name: F.count(name) for name in tables}
    )
    findings = []
    for name in child_tables:
        orphan_count = F.expr(
            f"CASE WHEN {key_col} IS NOT NULL AND _parent = 0 AND {name} > 0 THEN {name} END"
        )
        findings.append(
            _finding_struct(
                {"table_name": name},
                checked_rows=F.zeroifnull(F.sum(name)),
                violations=F.zeroifnull(F.sum(orphan_count)),
                missing_ids=F.count(orphan_count),
            )
        )
    return _build_report(id_counts, scope, findings)


def _finding_struct(labels: Mapping[str, str | None], **aggregates: Column) -> Column:
    """Build a struct representing one report row."""
    columns = {
        name: F.lit(label).cast("string") for name, label in labels.items()
    } | aggregates
    return F.struct(*(value.alias(name) for name, value in columns.items()))


def _build_report(
    df: DataFrame, scope: Sequence[str], findings: Sequence[Column]
) -> DataFrame:
    """Compute all findings in a single aggregation and return one row per finding and scope value."""
    return aggregate(df, scope, findings=F.array(*findings)).select(
        *scope, F.inline("findings")
    )
