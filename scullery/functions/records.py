"""Helpers for column names and row-level expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def to_bitmask(conditions: Iterable[Column]) -> Column:
    """Pack up to 63 conditions into a long, lowest bit first, with null as 0. Separate columns take 8 bytes each."""
    bits = (
        F.when(condition, 1 << bit).otherwise(0).cast("long")
        for bit, condition in enumerate(conditions)
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), bits)


def row_to_json(columns: Iterable[str]) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*map(quoted, columns)), _JSON_OPTIONS)


def row_digest(columns: Iterable[str]) -> Column:
    """Return the 32-byte SHA-256 hash of the given columns serialized as JSON."""
    return F.unhex(F.sha2(row_to_json(columns), 256))


def parse_json(text: Column | str) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value, so the text is wrapped in JSON to catch trailing content.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('[{"value":'), text, F.lit("}]")))
    return F.try_variant_get(wrapped, "$[0].value", "variant")


def is_nested(value: Column) -> Column:
    """Return whether a variant holds an object or an array."""
    as_object = value.try_cast("map<string, variant>")
    as_array = value.try_cast("array<variant>")
    return as_object.isNotNull() | as_array.isNotNull()
