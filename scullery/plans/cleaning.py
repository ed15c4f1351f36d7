"""Turn raw records into validated ones: flatten, deduplicate, clean, route and fill missing values.

Every step separates snapshots by ``load_date``, which also serves as the current date for a snapshot's
rows. The same plan therefore cleans a single snapshot or the entire raw layer, and a replay reproduces
the original run's output.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.functions.records import quoted, row_digest
from scullery.operators.groups import distinct_records, fill_from_group
from scullery.operators.rules import Rule, Step, apply_rules
from scullery.operators.structure import (
    aggregate,
    drop_nested_columns,
    filter_without_pushdown,
    normalize_column_names,
)
from scullery.plans.rules import STANDARD_RULES
from scullery.schema import OPTIONAL_FIELDS, SECONDARY_DATES, TEXT_FIELDS
from scullery.sources.responses import serialize_extra_fields
from scullery.sources.storage import materialize

METADATA_COLUMNS = ("load_date", "src_ord")
RESTAURANT_KEY = ("load_date", "camis")
_VISIT_KEY = (*RESTAURANT_KEY, "inspection_date")

# Missing values in these fields are filled from another record of the same restaurant.
FILLED_FIELDS = ("dba", "zipcode")

# Fields whose raw values are retained for auditing when cleaning sets them to null.
AUDITED_FIELDS = (
    "camis",
    "boro",
    "zipcode",
    "inspection_date",
    "score",
    "grade",
    *SECONDARY_DATES,
)

# These variable-length fields go last in shuffled rows, so the others keep fixed offsets and compress better.
_SKEWED_FIELDS = (
    *("boro", "dba", "street", "cuisine_description"),
    *("inspection_type", "action", "score", "grade", "grade_date"),
    *("violation_code", "critical_flag", "violation_description"),
)

IS_FUTURE = "inspection_date > CAST(load_date AS timestamp_ntz)"
IS_VALID = "reject_reason IS NULL"
IS_REJECTED = "reject_reason IS NOT NULL"

# Conditions for rejecting a cleaned record. The first matching reason is recorded.
REJECT_REASONS = {
    "invalid_camis": "camis IS NULL",
    "invalid_inspection_date": "inspection_date IS NULL AND NOT is_uninspected",
    "future_inspection_date": IS_FUTURE,
}


def flatten(raw: DataFrame) -> DataFrame:
    """Return the scalar columns with normalized names and every known field present as a string.

    Unknown scalar fields are retained, so they take part in deduplication. The load timestamp is
    dropped because it is not record content, and the location because it is nested.
    """
    df = drop_nested_columns(serialize_extra_fields(normalize_column_names(raw))).drop(
        "loaded_at", "location_json"
    )
    dtypes = dict(df.dtypes)
    missing_cols = {name: F.lit(None) for name in OPTIONAL_FIELDS if name not in dtypes}
    non_string_cols = {
        name: F.col(name)
        for name in TEXT_FIELDS
        if dtypes.get(name, "string") != "string"
    }
    return df.withColumns(
        {
            name: value.cast("string")
            for name, value in (missing_cols | non_string_cols).items()
        }
    )


def reject_reason() -> Column:
    """Return the reject reason for a cleaned record, or null if it is valid."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECT_REASONS.items()
    )
    return F.expr(f"CASE {cases} END")


def fill_missing_values(
    rows: DataFrame, source_df: DataFrame, fields: Sequence[str] = FILLED_FIELDS
) -> DataFrame:
    """Fill missing names and zip codes with the restaurant's first non-null value in ``source_df``."""
    return fill_from_group(rows, RESTAURANT_KEY, fields, "src_ord", source_df)


class Cleaning:
    """Cleans raw snapshots, exposing each stage as a lazy DataFrame.

    ``rules`` run in order and must be row-level. Missing values are filled after the last rule.

    Deduplication compares every field, so Spark cannot prune columns from its shuffle. Pass ``only``
    to select a subset of fields; the id and inspection date are always included. To size that
    shuffle, rows and keys are counted the first time a deduplicated stage is accessed.

    Cleaning nulls the invalid id or date that causes a rejection. With ``keep_originals``, a
    rejected record also retains its raw field values in the ``original`` struct.
    """

    def __init__(
        self,
        raw: DataFrame,
        rules: Sequence[Step] = STANDARD_RULES,
        *,
        only: Sequence[str] = TEXT_FIELDS,
        keep_originals: bool = False,
    ):
        self.flat = flatten(raw)
        self._keep_originals = keep_originals
        required_fields = {"camis", "inspection_date", *only}
        for step in reversed(rules):
            # A multi-column rule, such as the coordinates rule, needs all of its inputs to clean any of them.
            if isinstance(step, Rule) and not required_fields.isdisjoint(step.reads):
                required_fields.update(step.reads)
        self._unwanted = [name for name in TEXT_FIELDS if name not in required_fields]
        self._rules = [
            r
            for r in rules
            if not isinstance(r, Rule) or r.reads.keys().isdisjoint(self._unwanted)
        ]

    def clean(self, rows: DataFrame, keep_raw: Sequence[str] = ()) -> DataFrame:
        """Apply the rules and add ``reject_reason``, preserving the ``keep_raw`` inputs as ``raw_<field>``."""
        rows = rows.selectExpr("*", *(f"{name} AS raw_{name}" for name in keep_raw))
        return apply_rules(rows, self._rules).withColumn(
            "reject_reason", reject_reason()
        )

    @cached_property
    def distinct(self) -> DataFrame:
        """The raw records without exact duplicates, each with its occurrence count in ``copies``.

        For large inputs, full records stay co-located by restaurant, so later steps can pre-aggregate
        map-side and shuffle a restaurant's attributes once instead of once per visit.
        """
        leading_cols = [
            quoted(name) for name in self.flat.columns if name not in _SKEWED_FIELDS
        ]
        reordered = self.flat.select(*leading_cols, *_SKEWED_FIELDS)
        output_cols = [
            quoted(name)
            for name in self.flat.columns
            if name not in ("src_ord", *self._unwanted)
        ]
        deduplicated = distinct_records(
            reordered, "src_ord", _VISIT_KEY, self._unwanted, RESTAURANT_KEY
        )
        return deduplicated.select(*output_cols, "src_ord", "copies")

    @cached_property
    def every_row(self) -> DataFrame:
        """All cleaned records, including duplicates. Needs no shuffle; missing values are not filled."""
        return self.clean(self.flat.drop(*self._unwanted))

    @cached_property
    def routed(self) -> DataFrame:
        """The deduplicated, cleaned records, including rejects. Missing values are not filled."""
        return self._route(self.distinct)

    @cached_property
    def audited(self) -> DataFrame:
        """The ``routed`` records plus a ``_lost`` struct with the raw values of audited fields that became null."""
        fields = [name for name in AUDITED_FIELDS if name not in self._unwanted]
        nulled = (
            F.expr(f"if({name} IS NULL, _lost.{name}, NULL) AS {name}")
            for name in fields
        )
        return self._route(
            self.distinct.withColumn("_lost", F.struct(*fields))
        ).withColumn("_lost", F.struct(*nulled))

    def marked(self, derived_cols: Mapping[str, Column]) -> DataFrame:
        """Return only the restaurant key, ``derived_cols`` and ``copies`` for each ``routed`` record.

        Duplicates clean identically, so columns are derived from cleaned fields first and text is shuffled as a digest.
        """
        extra_cols = [
            quoted(name)
            for name in self.flat.columns
            if name not in (*METADATA_COLUMNS, *TEXT_FIELDS)
        ]
        fingerprint = F.struct(row_digest(TEXT_FIELDS), *extra_cols)
        cleaned = self.clean(
            self.flat.withColumn("_content", fingerprint).drop(*self._unwanted)
        )
        projected = cleaned.withColumns(dict(derived_cols)).select(
            *_VISIT_KEY, *derived_cols, "src_ord", "_content"
        )
        return distinct_records(projected, "src_ord", _VISIT_KEY).select(
            *RESTAURANT_KEY, *derived_cols, "copies"
        )

    def _route(self, rows: DataFrame) -> DataFrame:
        if not self._keep_originals:
            return self.clean(rows)
        original = F.struct(
            *(
                quoted(name)
                for name in self.flat.columns
                if name not in METADATA_COLUMNS
            )
        )
        cleaned = self.clean(rows.withColumn("original", original))
        return cleaned.withColumn(
            "original", F.expr(f"if({IS_REJECTED}, original, NULL)")
        )

    def fill(self, rows: DataFrame, fields: Sequence[str] = FILLED_FIELDS) -> DataFrame:
        """Fill missing values in cleaned rows from these snapshots. Rejected records can also supply values.

        A duplicate never precedes its original, so values can come from a narrow scan without deduplication.
        """
        return fill_missing_values(rows, self.every_row, fields)

    @property
    def kept(self) -> DataFrame:
        """The valid records, fully cleaned."""
        return self.fill(filter_without_pushdown(self.routed, IS_VALID)).drop(
            "reject_reason", "copies"
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected records, fully cleaned, with their ``reject_reason``."""
        return self.fill(self.routed.filter(IS_REJECTED)).drop("copies")

    def store_rejected(self) -> DataFrame:
        """Return the same rows as ``rejected``, materialized eagerly so full records are scanned only once."""
        return self.fill(
            materialize(self.routed.filter(IS_REJECTED).drop("copies"), "rejected")
        )

    def fates(self) -> DataFrame:
        """Return each raw row's outcome as ``fate``: ``duplicate``, a reject reason or ``kept``."""
        outcomes = self.routed.selectExpr(
            *METADATA_COLUMNS, "coalesce(reject_reason, 'kept') AS fate"
        )
        return self.flat.join(outcomes, list(METADATA_COLUMNS), "left").selectExpr(
            "src_ord", "load_date", "coalesce(fate, 'duplicate') AS fate"
        )


def reconcile_row_counts(raw: DataFrame, routed: DataFrame) -> DataFrame:
    """Check per snapshot that the duplicate, quarantined and kept row counts sum to the raw row count.

    Raw rows are counted in an independent scan and duplicates from the observed ``copies``, so any
    step that drops or multiplies rows fails the reconciliation.
    """
    raw_counts = aggregate(raw, ["load_date"], raw_rows=F.count("*"))
    routed_counts = aggregate(
        routed,
        ["load_date"],
        duplicate_rows=F.expr("sum(copies - 1)"),
        quarantined_rows=F.count("reject_reason"),
        kept_rows=F.expr(f"count_if({IS_VALID})"),
    )
    return (
        raw_counts.join(routed_counts, "load_date", "full")
        .fillna(0)
        .withColumn(
            "balanced",
            F.expr("raw_rows = duplicate_rows + quarantined_rows + kept_rows"),
        )
    )
