"""Strict parsers that return null for invalid input, whether or not ANSI mode is enabled.

Spark's casts are lenient: they accept ``1d`` and ``NaN`` as numbers and ``2024`` as a timestamp. Each
parser therefore validates the input against a regex before casting.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scullery.functions.text import empty_to_null, trim

NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TIME_OF_DAY_PATTERN = (
    r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
)
TIME_PATTERN = rf"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:{_TIME_OF_DAY_PATTERN})?"


def parse_number(text: Column | str) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    number = _extract_trimmed_match(text, NUMBER_PATTERN).cast("double")
    return F.when(number.between(-sys.float_info.max, sys.float_info.max), number)


def parse_time(text: Column | str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a valid ISO date with an optional time of day as a ``timestamp_ntz``.

    ``other_formats`` are fallback Spark datetime patterns, tried in order on non-ISO input. A pattern
    without an hour field matches only the date part, which may be followed by an ISO time of day.
    """
    candidates = [
        text,
        *(_to_iso_string(trim(text), pattern) for pattern in other_formats),
    ]
    return F.coalesce(
        *(
            _extract_trimmed_match(value, TIME_PATTERN).try_cast("timestamp_ntz")
            for value in candidates
        )
    )


def format_time(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``.

    ``date_format`` would convert through the session time zone and shift timestamps that fall in a DST gap.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)


def _to_iso_string(text: Column, pattern: str) -> Column:
    if set(pattern).isdisjoint("HhKk"):
        parsed_date = F.try_to_date(
            F.regexp_replace(text, rf"{_TIME_OF_DAY_PATTERN}\z", ""), pattern
        )
        return F.concat(
            parsed_date.cast("string"),
            F.regexp_extract(text, rf"{_TIME_OF_DAY_PATTERN}\z", 0),
        )
    # Parse as UTC so the session time zone cannot shift a timestamp that falls in a DST gap.
    micros = F.unix_micros(
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    )
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    ).cast("string")


def _extract_trimmed_match(text: Column | str, pattern: str) -> Column:
    return empty_to_null(F.regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1))
