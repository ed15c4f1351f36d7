from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from scullery.llm import frames
from scullery.llm.boilerplate import drop_boilerplate
from scullery.llm.queries import SITE_BOILERPLATE_SQL, site_boilerplate
from tests.llm.corpus import (
    collect_checked_rows,
    make_documents,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def brute_force(rows, max_ratio, min_pages):
    rows = [(doc_id, text, (*rest, "site")[0]) for doc_id, text, *rest in rows]
    pages_per_host = Counter(host for _, _, host in rows)
    doc_frequency = Counter(
        (host, line)
        for _, text, host in rows
        for line in {raw_line.strip() for raw_line in (text or "").split("\n")}
    )
    for doc_id, text, host in rows:
        lines = [] if text is None else text.split("\n")
        counts = [
            doc_frequency[host, line.strip()] if line.strip() else 0 for line in lines
        ]
        retained = [
            line
            for line, count in zip(lines, counts)
            if count < min_pages or count / pages_per_host[host] <= max_ratio
        ]
        yield doc_id, text, (
            None if text is None else "\n".join(retained),
            len(lines),
            len(lines) - len(retained),
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_matches_brute_force_on_edge_cases(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    menus = [f"menu {number}" for number in range(40)]
    rows = [
        (
            n,
            "\n".join([*menus[: n % 41], "", make_prose(n), " Home\r", "Home"]),
            ("a", "b", None)[n % 3],
        )
        for n in range(90)
    ]
    rows += [(100, "Home", "a"), (101, "Home", "elsewhere"), *edge_case_rows()]
    actual = collect_checked_rows(
        drop_boilerplate(
            with_clashing_columns(make_documents(spark, rows)), "source", 0.3, 2
        ),
        "trimmed",
    )
    assert Counter(actual) == Counter(brute_force(rows, 0.3, 2))
    assert {(100, "Home", ("", 1, 1)), (101, "Home", ("Home", 1, 0))} <= set(actual)


def test_computes_frequency_per_site_and_keeps_lines_at_threshold(spark):
    pages_per_host = {"small": 9, "large": 10}
    rows = [
        (n, f"{host} {n}" + "\nShare" * (n < 3), f"https://{host}.example/{n}")
        for host in pages_per_host
        for n in range(pages_per_host[host])
    ]
    trimmed_df = drop_boilerplate(
        make_documents(spark, rows),
        F.try_parse_url("source", F.lit("HOST")),
        max_ratio=0.3,
    )
    changed_rows = trimmed_df.filter("trimmed.n_dropped > 0").collect()
    assert sorted(row.trimmed.text for row in changed_rows) == [
        "small 0",
        "small 1",
        "small 2",
    ]


def test_scales_to_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"row {number}" for number in range(100_000))
    trimmed_df = drop_boilerplate(
        make_documents(spark, [f"{boilerplate}\nown {n}" for n in range(3)]), "source"
    )
    assert sorted(trimmed_df.select("trimmed.*").collect()) == [
        (f"own {n}", 100_001, 100_000) for n in range(3)
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    trimmed_df = drop_boilerplate(
        make_documents(spark, []).withColumn("trimmed", F.lit(1)), "source"
    )
    assert trimmed_df.select("trimmed.text").collect() == []
    assert "Python" not in trimmed_df._jdf.queryExecution().executedPlan().toString()


def test_site_boilerplate_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    actual = site_boilerplate(spark, sample_dir).collect()
    assert sorted(actual) == sorted(conn.sql(SITE_BOILERPLATE_SQL).fetchall())
    assert sum(row.n_dropped for row in actual) > 0
