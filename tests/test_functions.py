"""Test scalar column expressions against hand-computed results."""

import json
import math
import sys
from datetime import datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F

from scullery.functions.numbers import mean, overflows_decimal, percentage
from scullery.functions.parsing import format_time, parse_number, parse_time
from scullery.functions.records import parse_json, row_digest, row_to_json
from scullery.functions.text import (
    WHITE_SPACE,
    matches,
    contains_ignore_case,
    split_once,
    squish,
    trim,
)
from tests.support import make_dataframe


def evaluate(spark, expression, values):
    results = make_dataframe(spark, value=list(values)).select(expression).collect()
    return {value: result for value, (result,) in zip(values, results, strict=True)}


def test_trim_and_squish_handle_all_unicode_whitespace(spark):
    separators = {chr(code) for code in range(0x1C, 0x20)}
    assert (
        set(WHITE_SPACE)
        == {c for c in map(chr, range(sys.maxunicode)) if c.isspace()} - separators
    )
    padded_texts = [f"{space}a{space}{space}b{space}" for space in WHITE_SPACE]
    assert evaluate(spark, trim("value"), padded_texts) == {
        text: text[1:-1] for text in padded_texts
    }
    assert set(evaluate(spark, squish("value"), padded_texts).values()) == {"a b"}


def test_trim_and_squish_match_python_string_methods(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a \n\xa0é🙂", repeat=length)
    ]
    texts += [" " * 100_000, f" a{' ' * 100_000}b ", "ab " * 100_000]
    assert evaluate(spark, trim("value"), [*texts, None]) == {
        text: text.strip() for text in texts
    } | {None: None}
    assert evaluate(spark, squish("value"), texts) == {
        text: " ".join(text.split()) or None for text in texts
    }


def test_squish_converts_only_blank_strings_to_null(spark):
    expected = {
        "": None,
        WHITE_SPACE: None,
        None: None,
        chr(0x200B): chr(0x200B),
        "à": "à",
    }
    assert evaluate(spark, squish("value"), expected) == expected


def test_matches_requires_full_match(spark):
    expected = {
        "12": True,
        "12\n": False,
        "a12": False,
        "x": True,
        "xx": False,
        None: False,
    }
    assert evaluate(spark, matches("value", "[0-9]+|x"), expected) == expected


def test_contains_ignore_case_matches_literal_substring(spark):
    expected = {"so A.B!": True, "aXb": False, None: False}
    assert evaluate(spark, contains_ignore_case("value", "a.B"), expected) == expected


def test_split_once(spark):
    expected = {"a | b|c\t": ["a", "b|c"], "a": ["a"], "|": ["", ""], None: None}
    assert evaluate(spark, split_once("value", "|"), expected) == expected


def test_parse_number(spark):
    expected = {" +7\n": 7, "-.5": -0.5, "5.": 5, "1E2": 100}
    expected |= dict.fromkeys(
        ["1d", "1f", "NaN", "inf", "1e999", "0x10", "40,71", "1 2", ".", "٣", "", None]
    )
    assert evaluate(spark, parse_number("value"), expected) == expected


def test_parse_time(spark):
    expected = {
        "\t2024-02-29 ": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01T23:59:59.5": datetime(1, 1, 1, 23, 59, 59, 500_000),
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "2024",
            "2024-03-10T",
            "2024-03-10T10:00:60",
            "0000-01-01",
            "now",
            None,
        ]
    )
    assert evaluate(spark, parse_time("value"), expected) == expected


def test_parse_time_accepts_additional_formats(spark):
    expected = {
        "03/04/2024": datetime(2024, 3, 4),
        "2024-05-06": datetime(2024, 5, 6),
        "13/04/2024": None,
    }
    expected |= dict.fromkeys(
        [" 03/10/2024T02:30:00.000", "10.03.2024 02h30"], datetime(2024, 3, 10, 2, 30)
    )
    expected |= dict.fromkeys(
        [
            "02/30/2024",
            "01/01/0000",
            "3/4/2024",
            "03/10/2024T24:00:00",
            "03/10/2024 x",
            "",
            None,
        ]
    )
    assert (
        evaluate(
            spark, parse_time("value", ["MM/dd/yyyy", "dd.MM.yyyy HH'h'mm"]), expected
        )
        == expected
    )


def test_format_time_preserves_timestamp_in_session_dst_gap(spark):
    expected = {
        "2024-03-10T02:30:00.75": "2024-03-10 02:30:00",
        "2024-03-10": "2024-03-10 00:00:00",
        "x": None,
    }
    assert evaluate(spark, format_time(parse_time("value")), expected) == expected


def test_percentage_rounds_half_up_or_half_even(spark):
    df = make_dataframe(
        spark,
        part=[1, 3, 29, 17_430, 0, 10**15],
        whole=[400, 2000, 2000, 19_639, 0, 3 * 10**15],
    )
    results = df.select(
        percentage("part", "whole"), percentage("part", "whole", half_even=True)
    ).collect()
    assert results == [
        (0.3, 0.2),
        (0.2, 0.2),
        (1.5, 1.4),
        (88.8, 88.8),
        (None, None),
        (33.3, 33.3),
    ]


def test_mean_avoids_double_rounding_at_max_decimal_precision(spark):
    totals = pa.array([Decimal("499999.9"), Decimal("0.1"), None], pa.decimal128(38, 1))
    df = make_dataframe(spark, total=totals, n=[10_000_000, 2, 0])
    results = df.select(mean("total", "n", places=1), mean("total", "n")).collect()
    assert results == [(0.0, 0.04999999), (0.1, 0.05), (None, None)]


def test_overflows_decimal_checks_rounded_value(spark):
    expected = {
        9999.94: False,
        9999.95: True,
        -9999.95: True,
        math.inf: True,
        math.nan: False,
        None: False,
    }
    assert (
        evaluate(spark, overflows_decimal(F.col("value"), "decimal(5,1)"), expected)
        == expected
    )


def test_row_to_json_preserves_nulls_and_dotted_column_names(spark):
    df = make_dataframe(
        spark, **{"a.b": ['say "x"'], "n": pa.array([None], pa.float64())}
    )
    assert json.loads(df.select(row_to_json(df.columns)).first()[0]) == {
        "a.b": 'say "x"',
        "n": None,
    }


def test_row_digest_avoids_concatenation_collisions(spark):
    df = make_dataframe(
        spark,
        a=["ab", "a", "", None, "null", "ab", None],
        b=["", "b", "ab", "ab", "ab", None, None],
    )
    assert df.union(df).select(row_digest(["a", "b"])).distinct().count() == 7


def test_parse_json_requires_exactly_one_value(spark):
    expected = {' {"a": 1} ': '{"a":1}'} | dict.fromkeys(
        ['{"a": 1} x', '{"a": 1}}', '{"a": 1},{}', "{", "", None]
    )
    assert evaluate(spark, F.to_json(parse_json("value")), expected) == expected
