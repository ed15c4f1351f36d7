"""Test pagination, response parsing and the raw layer. URLs and tokens are fake; no network calls are made."""

import io
import json
import urllib.error
from datetime import date
from urllib.parse import parse_qs, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scullery.jobs import extraction
from scullery.plans.cleaning import Cleaning
from scullery.sources.paged_api import PagedFeed, fetch_pages, http_source
from scullery.sources.raw_layer import RawLayer, read_snapshot
from scullery.sources.responses import (
    IncompletePullError,
    pull_records,
    expand_extra_fields,
    flatten_records,
)
from scullery.sources.storage import Location
from tests.support import TODAY, make_page, collect_sorted_rows, table, write_folder

YESTERDAY = date(2026, 8, 31)


def make_page_source(total, log_path, failures=()):
    """Return a fake source of IDs from 0 that logs requests to ``log_path`` and times out once per ``failures`` entry."""

    def fetch_page(offset, limit, token, timeout):
        with open(log_path, "a") as log_file:
            log_file.write(f"{offset} {token} {timeout}\n")
        with open(log_path) as log_file:
            if [int(line.split()[0]) for line in log_file].count(
                offset
            ) <= failures.count(offset):
                raise TimeoutError
        return 200, json.dumps(
            [
                {"camis": str(record_id)}
                for record_id in range(offset, min(offset + limit, total))
            ]
        )

    return fetch_page


def small_feed(source):
    return PagedFeed(
        source,
        "secret",
        timeout=5,
        page_size=2,
        concurrency=3,
        pages_per_task=2,
        retry_seconds=0,
    )


@pytest.mark.parametrize("total", [0, 5, 12, 27])
def test_every_record_is_fetched_once(spark, tmp_path, total):
    log_path = tmp_path / "requests"
    pages_df = fetch_pages(spark, small_feed(make_page_source(total, log_path)))
    expected_pages = [
        (offset, min(2, total - offset)) for offset in range(0, total + 1, 2)
    ]
    assert (
        collect_sorted_rows(pages_df, "page_offset", "record_count") == expected_pages
    )
    assert collect_sorted_rows(
        flatten_records(pull_records(pages_df)), "src_ord", "camis"
    ) == [(n, str(n)) for n in range(total)]
    requests = log_path.read_text().splitlines()
    assert len(set(requests)) == len(requests) < len(expected_pages) + 3
    assert "0 secret 5" in requests


def test_large_pages_are_written_to_separate_files(spark, tmp_path):
    feed = PagedFeed(
        make_page_source(120_000, tmp_path / "requests"),
        page_size=50_000,
        concurrency=1,
    )
    assert len(fetch_pages(spark, feed).inputFiles()) == 3


def test_tolerates_transient_failures_and_failures_past_last_page(spark, tmp_path):
    source = make_page_source(5, tmp_path / "requests", failures=[2, 2, 6, 6, 6])
    assert collect_sorted_rows(
        fetch_pages(spark, small_feed(source)), "page_offset", "record_count"
    ) == [(0, 2), (2, 2), (4, 1)]


@pytest.mark.parametrize("answer", [(500, "[]"), (200, '[{"camis": "1"'), (200, "[1]")])
def test_fetch_raises_when_page_retries_are_exhausted(spark, answer):
    feed = small_feed(lambda offset, *_: answer if offset == 2 else (200, "[{}, {}]"))
    with pytest.raises(IncompletePullError, match="offset 2"):
        fetch_pages(spark, feed)


def test_http_source_requests_ordered_page_and_reports_errors(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.get_header("X-app-token") != "secret":
            raise urllib.error.HTTPError(request.full_url, 403, "Forbidden", None, None)
        response = io.BytesIO(
            json.dumps([parse_qs(urlparse(request.full_url).query), timeout]).encode()
        )
        response.status = 200
        return response

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    source = http_source("https://feed.invalid/rows.json")
    status, body = source(50, 25, "secret", 40)
    assert (status, json.loads(body)) == (
        200,
        [{"$offset": ["50"], "$limit": ["25"], "$order": [":id"]}, 40],
    )
    assert source(0, 25, None, 40) == (403, "Forbidden")
    assert "secret" not in repr(small_feed(source))


def test_unknown_keys_become_columns_without_colliding(spark):
    records = [
        {"Tag": "[x]", "tag ": 1, "CAMIS": "9", "seats": "4"},
        {"tag ": "1", "seats": {"in": 4}, "Tag": None},
    ]
    df = expand_extra_fields(
        flatten_records(
            pull_records(table(spark, "feed_pages", [make_page(0, records)]))
        )
    )
    assert df.dtypes[-4:] == [
        ("camis_", "string"),
        ("Tag", "string"),
        ("seats", "variant"),
        ("tag_", "string"),
    ]
    result_df = df.selectExpr(
        "src_ord", "camis", "camis_", "Tag", "to_json(seats)", "tag_"
    )
    assert collect_sorted_rows(result_df) == [
        (0, None, "9", "[x]", '"4"', "1"),
        (1, None, None, None, '{"in":4}', '"1"'),
    ]


@pytest.mark.parametrize("record", [{"Zone": "1", "zone ": "2"}, {"CAMIS": "1"}])
def test_normalizing_colliding_keys_fails(spark, tmp_path, record):
    with pytest.raises(ValueError, match="collide"):
        extraction.feed_with_normal_names(
            spark, write_folder(tmp_path, feed_pages=[make_page(0, [record])])
        )


def test_extraction_stages_match_field_catalog(spark, small_dir):
    raw_df = extraction.feed_as_table(spark, small_dir)
    normalized_df = extraction.feed_with_normal_names(spark, small_dir)
    flat_df = extraction.feed_without_nesting(spark, small_dir)
    catalog = extraction.feed_field_catalog(spark, small_dir).collect()
    raw_table = raw_df.toArrow()
    assert {row.field_name: row.filled_records for row in catalog} == {
        name: len(raw_table) - raw_table[name].null_count for name in raw_df.columns[1:]
    }
    assert set(normalized_df.columns[1:]) == {row.column_name for row in catalog}
    assert set(flat_df.columns[1:]) == {
        row.column_name for row in catalog if not row.dropped
    }
    assert collect_sorted_rows(flat_df) == collect_sorted_rows(
        normalized_df, *flat_df.columns
    )


def test_rerun_overwrites_only_its_partition_and_archives_old_snapshot(spark, tmp_path):
    layer = RawLayer(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        layer.read()
    layer.write(
        table(
            spark,
            "raw_inspections",
            [{"dba": "old", "load_date": YESTERDAY}, {"dba": "a"}, {"dba": "b"}],
        )
    )
    layer.write(table(spark, "raw_inspections", [{"dba": "again"}]))
    assert layer.dates() == [YESTERDAY, TODAY]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "load_date", "dba"
    ) == [(YESTERDAY, "old"), (TODAY, "again")]
    assert collect_sorted_rows(layer.read(), "load_date", "dba") == [(TODAY, "again")]
    assert collect_sorted_rows(layer.read(YESTERDAY), "load_date", "dba") == [
        (YESTERDAY, "old")
    ]
    (archive_dir,) = tmp_path.glob("_replaced/*/load_date=*")
    assert collect_sorted_rows(read_snapshot(spark, str(archive_dir)), "dba") == [
        ("a",),
        ("b",),
    ]


def test_failed_write_preserves_existing_snapshot(spark, tmp_path):
    layer = RawLayer(spark, str(tmp_path))
    df = table(spark, "raw_inspections", [{"dba": "good"}])
    layer.write(df)
    with pytest.raises(Exception, match="disk full"):
        layer.write(
            layer.read().selectExpr(
                "load_date", "string(raise_error('disk full')) AS dba"
            )
        )
    assert collect_sorted_rows(layer.read_all(), "dba") == [("good",)]


@pytest.mark.parametrize(
    ("moves", "visible"), [(0, "first"), (1, "second"), (2, "second")]
)
def test_interrupted_overwrite_keeps_all_partitions_readable(
    spark, tmp_path, monkeypatch, moves, visible
):
    original_move = Location.move_to
    allowed_moves = iter(range(moves))

    def failing_move(source, target):
        if next(allowed_moves, None) is None:
            raise OSError("power cut")
        original_move(source, target)

    layer = RawLayer(spark, str(tmp_path))
    layer.write(
        table(
            spark,
            "raw_inspections",
            [{"dba": "old", "load_date": YESTERDAY}, {"dba": "first"}],
        )
    )
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="power cut"):
        patcher.setattr(Location, "move_to", failing_move)
        layer.write(table(spark, "raw_inspections", [{"dba": "second"}]))
    assert collect_sorted_rows(
        RawLayer(spark, str(tmp_path)).read(), "load_date", "dba"
    ) == [(TODAY, visible)]
    assert collect_sorted_rows(layer.read_all(), "load_date", "dba") == [
        (YESTERDAY, "old"),
        (TODAY, visible),
    ]
    layer.write(table(spark, "raw_inspections", [{"dba": "third"}]))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "dba") == [
        ("old",),
        ("third",),
    ]


def test_external_snapshots_are_ordered_by_file_and_row(spark, tmp_path):
    partition_dir = tmp_path / "load_date=2026-09-01"
    partition_dir.mkdir()
    pq.write_table(pa.table({"dba": ["c", "d"]}), partition_dir / "part 2.parquet")
    pq.write_table(
        pa.table({"dba": ["a", "b"]}),
        partition_dir / "part 1.parquet",
        row_group_size=1,
    )
    positions, names = zip(
        *collect_sorted_rows(RawLayer(spark, str(tmp_path)).read(), "src_ord", "dba")
    )
    assert names == tuple("abcd") and len(set(positions)) == 4


@pytest.mark.parametrize(
    ("job", "choose"),
    [
        (extraction.write_latest_snapshot, max),
        (extraction.read_latest_snapshot, max),
        (extraction.read_earliest_snapshot, min),
    ],
)
def test_snapshot_round_trip_preserves_rows(spark, awkward_dir, job, choose):
    raw_df = spark.read.parquet(f"{awkward_dir}/raw_inspections.parquet")
    rows = collect_sorted_rows(raw_df)
    load_date = choose(row[1] for row in rows)
    assert collect_sorted_rows(job(spark, awkward_dir), *raw_df.columns) == [
        row for row in rows if row[1] == load_date
    ]
