"""String expressions with Unicode-aware whitespace handling and full-string matching."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Matches any whitespace run except a single ASCII space, where the no-op replacement would double the cost.
_IRREGULAR_WHITE_SPACE_PATTERN = r"(?U)\s(?:\s+|(?<! ))"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` leaves tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def squish(text: Column | str) -> Column:
    """Trim the text, collapse whitespace runs to a single space, and convert an empty result to null."""
    return empty_to_null(
        F.trim(F.regexp_replace(text, _IRREGULAR_WHITE_SPACE_PATTERN, " "))
    )


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return empty_to_null(trim(text)).isNull()


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the text fully matches ``pattern``; false for null."""
    return F.coalesce(F.rlike(text, F.lit(rf"\A(?:{pattern})\z")), F.lit(False))


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null."""
    return F.when(matches(text, pattern), text)


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Return whether the text contains ``substring``, ignoring case; false for null."""
    return F.coalesce(F.contains(F.lower(text), F.lit(substring.lower())), F.lit(False))


def null_unless_in(value: Column, allowed: Sequence[str]) -> Column:
    """Return the value if it exactly matches one of ``allowed``, otherwise null."""
    return F.when(value.isin(*allowed), value)


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def split_once(text: Column | str, separator: str) -> Column:
    """Split on the first ``separator`` into an array of trimmed parts, with one element if there is no separator."""
    return F.transform(F.split(text, re.escape(separator), 2), trim)
