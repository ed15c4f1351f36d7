"""Test helpers for building tables, running SQL against a data folder, and comparing rows."""

import json
import math
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scullery.jobs.sql import expand
from scullery.schema import COORDINATES, RESTAURANT_TEXT, TEXT_FIELDS
from scullery.sources.storage import Location, scratch_folder

TODAY = date(2026, 9, 1)

_TEXT = pa.string()
_ID = pa.int64()
_FLAG = pa.bool_()
_DAY = pa.date32()
_TIME = pa.timestamp("us")
_INSTANT = pa.timestamp("us", "UTC")
_INSPECTION_TYPE_COLUMNS = {"inspection_program": _TEXT, "inspection_type": _TEXT}
_VIOLATION_COLUMNS = {
    "violation_code": _TEXT,
    "violation_description": _TEXT,
    "critical_flag": _TEXT,
    "is_critical": _FLAG,
}
_STAGED_COLUMNS = {"row_ord": _ID, "batch_no": _ID, "camis": _TEXT}


def _inspection_columns(numeric_type, date_type):
    outcome_columns = {
        "action": _TEXT,
        "score": numeric_type,
        "grade": _TEXT,
        "grade_date": date_type,
    }
    return {
        "inspection_date": date_type,
        **_INSPECTION_TYPE_COLUMNS,
        **outcome_columns,
        "is_closed": _FLAG,
        "is_uninspected": _FLAG,
    }


def _restaurant_columns(coordinate_type):
    return dict.fromkeys(RESTAURANT_TEXT, _TEXT) | dict.fromkeys(
        COORDINATES, coordinate_type
    )


COLUMNS = {
    "raw_inspections": {
        "src_ord": _ID,
        "load_date": _DAY,
        **dict.fromkeys(TEXT_FIELDS, _TEXT),
        "location": pa.struct({"type": _TEXT, "coordinates": pa.list_(pa.float64())}),
        "loaded_at": _INSTANT,
    },
    "feed_pages": {
        "fetch_id": _ID,
        "page_offset": _ID,
        "page_limit": pa.int32(),
        "fetched_at": _INSTANT,
        "http_status": pa.int32(),
        "body": _TEXT,
    },
    "stored_restaurants": {
        "camis": _TEXT,
        **_restaurant_columns(pa.decimal128(9, 6)),
        "loaded_at": _TIME,
    },
    "stored_inspections": {
        "inspection_id": _ID,
        "camis": _TEXT,
        **_inspection_columns(pa.decimal128(5, 1), _DAY),
        "loaded_at": _TIME,
    },
    "stored_violations": {
        "violation_id": _ID,
        "camis": _TEXT,
        "inspection_date": _DAY,
        **_INSPECTION_TYPE_COLUMNS,
        **_VIOLATION_COLUMNS,
        "loaded_at": _TIME,
    },
    "stored_quarantine": {
        "quarantine_id": _ID,
        **dict.fromkeys(
            ["camis", "dba", "inspection_date", "reject_reason", "raw_record"], _TEXT
        ),
        "loaded_at": _INSTANT,
    },
    "staged_restaurants": _STAGED_COLUMNS | _restaurant_columns(pa.float64()),
    "staged_inspections": _STAGED_COLUMNS | _inspection_columns(pa.float64(), _TIME),
    "staged_violations": _STAGED_COLUMNS
    | {"inspection_date": _TIME}
    | _INSPECTION_TYPE_COLUMNS
    | _VIOLATION_COLUMNS,
}

_WRITTEN_AT = datetime(2026, 9, 1, 6, tzinfo=UTC)
_DEFAULTS = {
    "load_date": TODAY,
    "loaded_at": _WRITTEN_AT,
    "fetched_at": _WRITTEN_AT,
    "http_status": 200,
    "batch_no": 1,
    "is_uninspected": False,
}


def arrow_table(name, rows):
    """Build the named Arrow table from dicts. IDs default to the row index and most other columns to null."""
    id_column = next(iter(COLUMNS[name]))
    records = [{id_column: index, **_DEFAULTS, **row} for index, row in enumerate(rows)]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[name]))


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def make_dataframe(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def write_folder(data_dir, **tables):
    """Write every table to a data folder as Parquet. Omitted tables are written empty."""
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def make_page(offset, records, limit=2, **overrides):
    body = records if isinstance(records, str) else json.dumps(records)
    return {"page_offset": offset, "page_limit": limit, "body": body, **overrides}


def make_visit(camis, day, code=None, **overrides):
    return {"camis": camis, "inspection_date": day, "violation_code": code, **overrides}


def collect_tables(version, exclude_columns=()):
    """Collect the sorted rows of every table in a store version, keyed by table name."""
    return {
        name: collect_sorted_rows(version.read(name).drop(*exclude_columns))
        for name in version.tables
    }


def list_scratch_folders(spark):
    """Return the folder names in the session's scratch directory."""
    temp_folder = scratch_folder(spark, "probe")
    temp_folder.discard()
    return set(Location(spark, temp_folder.uri.rpartition("/")[0]).names())


def run_sql(data_dir, query):
    """Run a DuckDB query, expanding any shared SQL definitions, and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in COLUMNS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(expand(query))
        return result.columns, result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows are equal within a floating-point tolerance."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"
    assert len(actual) == len(expected)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or math.isnan(a) and math.isnan(b)
    return a == b and isinstance(a, Decimal) == isinstance(b, Decimal)


def _sort_key(row):
    return [
        (value is not None, round(value, 8) if isinstance(value, float) else value)
        for value in row
    ]
