"""Test the CLI end to end, from extraction to reporting. The feed URL and records are synthetic."""

import json

import pytest

from scullery import cli
from scullery.operators.constraints import ConstraintError
from scullery.sources.raw_layer import RawLayer
from tests.support import collect_sorted_rows, table


def test_refresh_then_query(spark, tmp_path, monkeypatch, capsys):
    inspection = {"boro": "Bronx", "inspection_date": "2024-01-01"}
    records = [
        {"camis": str(index), "grade": grade, **inspection}
        for index, grade in enumerate("AAB")
    ]
    monkeypatch.setattr(
        cli,
        "http_source",
        lambda url: lambda offset, limit, *_: (
            200,
            json.dumps(records[offset : offset + limit]),
        ),
    )
    raw_args = ["--raw", str(tmp_path / "raw")]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    feed_args = ["--url", "https://feed.invalid", "--page-size", "2"]
    cli.main(
        ["refresh", "--day", "2026-08-01", *feed_args, *raw_args, *warehouse_args],
        spark,
    )
    assert "load_date=2026-08-01" in capsys.readouterr().out

    long_id_record = {"camis": "1" * 13, "inspection_date": "2024-01-01"}
    RawLayer(spark, raw_args[1]).write(
        table(spark, "raw_inspections", [long_id_record])
    )
    for command in ("load", "merge"):
        with pytest.raises(ConstraintError, match="max_length"):
            cli.main([command, *raw_args, *warehouse_args], spark)

    cli.main(
        [
            "report",
            "grades-by-borough",
            *warehouse_args,
            "--output",
            str(tmp_path / "report"),
        ],
        spark,
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        ("Bronx", 2, 1, 0, 3, 66.7)
    ]
    (tmp_path / "query.sql").write_text(
        "SELECT count(*) FILTER (WHERE grade = 'A') * 111 AS n FROM fct_inspection;\n"
    )
    cli.main(["sql", str(tmp_path / "query.sql"), *warehouse_args], spark)
    assert "222" in capsys.readouterr().out


def test_runs_job_by_name(spark, small_dir, capsys):
    cli.main(["run", "report_grade_recovery", "--data", small_dir], spark)
    assert "starting_grade" in capsys.readouterr().out


def test_export_reports_missing_settings(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("SCULLERY_DB_URL", raising=False)
    with pytest.raises(ValueError, match="missing database settings: url"):
        cli.main(["export", "--warehouse", str(tmp_path)], spark)
