"""Profile raw fields to detect drift in the feed before it is loaded.

Profiles count every row, including duplicates, so none of them shuffles full records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.functions.parsing import (
    NUMBER_PATTERN,
    TIME_PATTERN,
    parse_number,
    parse_time,
)
from scullery.functions.sketches import distinct_sketch
from scullery.functions.text import is_blank, null_unless_in, matches, squish
from scullery.operators.skew import frequent_items
from scullery.operators.structure import aggregate, aggregate_long
from scullery.plans import rules
from scullery.schema import (
    BOROUGHS,
    COORDINATES,
    CRITICAL_FLAGS,
    GRADES,
    SECONDARY_DATES,
    TEXT_FIELDS,
)

NUMBER_FIELDS = ("score", *COORDINATES)
TIME_FIELDS = ("inspection_date", *SECONDARY_DATES)


def column_cardinality(
    raw: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return non-null and approximate distinct counts per snapshot and field. Only sketches are shuffled."""

    def build_measures(name: str) -> dict[str, Column]:
        # An unmerged sketch's estimate depends on input order; a merged sketch's depends only on its registers.
        estimate = F.hll_sketch_estimate(
            F.hll_union(distinct_sketch(name), distinct_sketch(name))
        )
        return {"filled_rows": F.count(name), "approx_distinct": estimate}

    return _aggregate_per_field(raw, {name: build_measures(name) for name in fields})


def frequent_values(
    raw: DataFrame,
    fields: Sequence[str] = ("camis", "dba", "phone", "latitude", "longitude"),
    min_fraction: float = 0.005,
) -> DataFrame:
    """Find hot keys and placeholders: all values in at least ``min_fraction`` of rows, and none below half that.

    One frequent-items sketch per field is merged across tasks. It is sized for an error below a
    tenth of ``min_fraction``, and the reporting threshold is three quarters of ``min_fraction``.
    """
    top_k = int(2 / min_fraction)
    return (
        frequent_items(raw.select(*fields), top_k, tracked=min(20 * top_k, 1_000_000))
        .unpivot("total", list(fields), "column_name", "top")
        .select(
            "total", "column_name", F.inline("top").alias("raw_value", "approx_rows")
        )
        .filter(
            f"raw_value IS NOT NULL AND approx_rows >= {0.75 * min_fraction}D * total"
        )
        .drop("total")
    )


def profile_whitespace(
    raw: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Count blank values, and non-blank values that need whitespace normalization, per snapshot and field."""

    def build_measures(name: str) -> dict[str, Column]:
        blank = F.isnotnull(name) & is_blank(name)
        return {
            "blank_rows": F.count_if(blank),
            "untidy_rows": F.count_if(squish(name) != F.col(name)),
        }

    return _aggregate_per_field(raw, {name: build_measures(name) for name in fields})


def formats(raw: DataFrame) -> DataFrame:
    """Count non-null raw values and those matching the expected pattern, per snapshot and fixed-format field."""
    patterns = {"camis": rules.PERMIT_ID_PATTERN, "zipcode": rules.ZIPCODE_PATTERN}
    patterns |= dict.fromkeys(NUMBER_FIELDS, NUMBER_PATTERN) | dict.fromkeys(
        TIME_FIELDS, TIME_PATTERN
    )
    measures = {
        name: {
            "filled_rows": F.count(name),
            "matching_rows": F.count_if(matches(name, pattern)),
        }
        for name, pattern in patterns.items()
    }
    return _aggregate_per_field(raw, measures)


def number_ranges(raw: DataFrame) -> DataFrame:
    """Return the count, min and max of parseable values per snapshot and numeric field."""
    parsed = raw.withColumns({name: parse_number(name) for name in NUMBER_FIELDS})
    return _aggregate_per_field(
        parsed, {name: _range_aggregates(name) for name in NUMBER_FIELDS}
    )


def time_ranges(raw: DataFrame) -> DataFrame:
    """Return the count, min and max of parseable values per snapshot and date field.

    ``future_rows`` counts the values later than the start of the load date.
    """
    parsed = raw.withColumns({name: parse_time(name) for name in TIME_FIELDS})
    measures = {
        name: _range_aggregates(name)
        | {
            "future_rows": F.expr(
                f"count_if({name} > CAST(load_date AS timestamp_ntz))"
            )
        }
        for name in TIME_FIELDS
    }
    return _aggregate_per_field(parsed, measures)


def case_variants(raw: DataFrame, field: str) -> DataFrame:
    """Find values of a field that have multiple spellings differing only in case."""
    variants = aggregate(
        raw.groupBy(field).count(),
        [F.upper(field).alias(field)],
        spellings=F.count("*"),
        row_count=F.sum("count"),
    )
    return variants.filter("spellings > 1")


def value_patterns(raw: DataFrame, field: str) -> DataFrame:
    """Count rows per value pattern, masking each digit as ``9`` and each letter as ``a``."""
    pattern = F.regexp_replace(F.regexp_replace(field, "[0-9]", "9"), "[A-Za-z]", "a")
    return aggregate(raw, [pattern.alias("shape")], row_count=F.count("*"))


def inspection_types(raw: DataFrame) -> DataFrame:
    """Count rows per inspection program and type."""
    return aggregate(
        rules.program_and_type(raw),
        ["inspection_program", "inspection_type"],
        row_count=F.count("*"),
    )


def unlisted_values(raw: DataFrame) -> DataFrame:
    """Count rows for each categorical value that does not exactly match one of its field's allowed values."""
    allowed = {"boro": BOROUGHS, "grade": GRADES, "critical_flag": CRITICAL_FLAGS}
    invalid = raw.select(
        *(
            F.nullif(name, null_unless_in(F.col(name), allowed[name])).alias(name)
            for name in allowed
        )
    )
    values = invalid.unpivot([], list(allowed), "column_name", "raw_value").filter(
        "raw_value IS NOT NULL"
    )
    return aggregate(values, values.columns, row_count=F.count("*"))


def rounding_changes(df: DataFrame, field: str, places: int) -> DataFrame:
    """Find values of a field that would change if rounded to ``places`` decimals, half away from zero."""
    rounded = F.round(field, places)
    return aggregate(
        df.filter(rounded != F.col(field)),
        [field],
        rounded=rounded,
        row_count=F.count("*"),
    )


def _range_aggregates(name: str) -> dict[str, Column]:
    return {
        "readable_rows": F.count(name),
        "least": F.min(name),
        "greatest": F.max(name),
    }


def _aggregate_per_field(
    raw: DataFrame, measures: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute each field's named aggregates in a single pass, returning one row per snapshot and field."""
    measure_structs = {
        field: F.struct(
            *(measure.alias(name) for name, measure in field_measures.items())
        )
        for field, field_measures in measures.items()
    }
    long_df = aggregate_long(
        raw, ["load_date"], measure_structs, "column_name", "measures"
    )
    return long_df.select("load_date", "column_name", "measures.*")
