"""Extract, load and query restaurant inspections.

If a command fails or its load is rejected, it exits with an error and is safe to rerun.
Secrets are read from environment variables: SCULLERY_API_TOKEN for the feed, and SCULLERY_DB_URL,
SCULLERY_DB_USER and SCULLERY_DB_PASSWORD for the database.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scullery.analytics import reports
from scullery.jobs.catalog import JOBS
from scullery.operators.structure import literal_dataframe
from scullery.plans import merging, profiling, releasing
from scullery.plans import refresh as daily
from scullery.schema import WAREHOUSE
from scullery.session import start_session
from scullery.sources.database import Database
from scullery.sources.paged_api import PagedFeed, fetch_pages, http_source
from scullery.sources.raw_layer import RawLayer
from scullery.sources.store import TableStore, Version

REPORTS = {
    "grades-by-borough": (
        reports.grades_by_borough,
        "fct_inspection",
        "dim_restaurant",
    ),
    "top-critical-violations": (reports.top_critical_violations, "fct_violation"),
    "worst-cuisines": (reports.worst_cuisines, "fct_inspection", "dim_restaurant"),
    "grade-recovery": (reports.grade_recovery, "fct_inspection"),
}


def extract(
    spark: SparkSession, url: str, raw: str, day: date | None, page_size: int
) -> None:
    """Extract the full feed into the raw layer and print the snapshot path."""
    feed = PagedFeed(
        http_source(url), os.environ.get("SCULLERY_API_TOKEN"), page_size=page_size
    )
    print(daily.extract(fetch_pages(spark, feed), raw, day))


def load(
    spark: SparkSession, raw: str, warehouse: str, day: date | None, **reading
) -> DataFrame:
    """Reload the warehouse from a raw snapshot and report row counts."""
    result = daily.load(
        spark, RawLayer(spark, raw).path(day), warehouse, daily.LoadOptions(**reading)
    )
    result.require_sound()
    return literal_dataframe(
        spark,
        {**result.counts, **result.rows_after}.items(),
        "metric string, metric_value bigint",
    )


def refresh(
    spark: SparkSession,
    url: str,
    raw: str,
    warehouse: str,
    day: date | None,
    page_size: int,
    **reading,
) -> DataFrame:
    """Extract a snapshot, then load it into the warehouse."""
    day = day or date.today()
    extract(spark, url, raw, day, page_size)
    return load(spark, raw, warehouse, day, **reading)


def merge(
    spark: SparkSession, raw: str, warehouse: str, day: date | None, **reading
) -> DataFrame:
    """Merge a raw snapshot's recent inspections into an existing warehouse."""
    snapshot = RawLayer(spark, raw).read(day)
    options = daily.LoadOptions(**reading)
    changes = merging.merge_snapshot(
        TableStore(spark, warehouse), snapshot, options=options
    )
    rows = [(name, *counts) for name, counts in changes.items()]
    return literal_dataframe(
        spark,
        rows,
        "table_name string, inserted bigint, updated bigint, deleted bigint",
    )


def release(spark: SparkSession, warehouse: str, day: date | None) -> DataFrame:
    """Load and list quarantined records whose id was recovered or whose date is no longer in the future."""
    return releasing.release_quarantine(
        TableStore(spark, warehouse), day or date.today()
    ).filter("released")


def export(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reload a relational database from the warehouse."""
    database = Database(
        spark,
        *(
            os.environ.get(f"SCULLERY_DB_{name}")
            for name in ("URL", "USER", "PASSWORD")
        ),
    )
    version = TableStore(spark, warehouse).current()
    database.create_tables(WAREHOUSE.values())
    database.reload({name: version.read(name) for name in WAREHOUSE})
    return _get_table_shapes(version)


def report(spark: SparkSession, name: str, warehouse: str) -> DataFrame:
    """Run a standard report on the warehouse."""
    build_report, *table_names = REPORTS[name]
    return build_report(*map(TableStore(spark, warehouse).current().read, table_names))


def sql(spark: SparkSession, file: Path, warehouse: str) -> DataFrame:
    """Run a SQL query from a file against the warehouse tables."""
    TableStore(spark, warehouse).current().register_views()
    return spark.sql(file.read_text(encoding="utf-8"))


def run(spark: SparkSession, job: str, data: str) -> DataFrame:
    """Run a predefined job on a data directory."""
    return JOBS[job](spark, data)


COMMANDS = (extract, load, refresh, merge, release, export, report, sql, run)

# Maps each command parameter to its argparse argument name and options.
_ARGUMENTS = {
    "url": ("--url", {"required": True, "help": "the feed's JSON endpoint"}),
    "raw": ("--raw", {"required": True, "help": "the raw layer's folder"}),
    "warehouse": ("--warehouse", {"required": True, "help": "the warehouse's folder"}),
    "data": (
        "--data",
        {"required": True, "help": "a folder with one <table>.parquet per table"},
    ),
    "day": (
        "--day",
        {
            "type": date.fromisoformat,
            "help": "by default the latest snapshot, or else today",
        },
    ),
    "page_size": (
        "--page-size",
        {"type": int, "default": 50_000, "help": "records per request"},
    ),
    "name": ("name", {"choices": REPORTS}),
    "file": ("file", {"type": Path}),
    "job": ("job", {"choices": JOBS, "metavar": "job", "help": "one of: %(choices)s"}),
}

# Options shared by the commands that read a snapshot.
_READ_OPTIONS = {
    "--date-format": {
        "dest": "date_formats",
        "action": "append",
        "default": [],
        "help": "such as MM/dd/yyyy",
    },
    "--fold-keys": {
        "action": "store_true",
        "help": "recognize known fields whose keys are padded or in another case",
    },
    "--keep-originals": {
        "action": "store_true",
        "help": "keep rejected records in the quarantine as they arrived",
    },
    "--max-reject-share": {
        "type": float,
        "default": 0.5,
        "help": "refuse above this share of rejects (%(default)s)",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show its result or write it to ``--output``."""
    arguments = vars(_build_parser().parse_args(argv))
    command, output_path, num_rows = (
        arguments.pop(name) for name in ("command", "output", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("scullery").setLevel(logging.INFO)
    result = command(spark or start_session(), **arguments)
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scullery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            for flag, kwargs in (
                _READ_OPTIONS.items()
                if parameter == "reading"
                else [_ARGUMENTS[parameter]]
            ):
                subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="how many rows of the result to show (%(default)s)",
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def _get_table_shapes(version: Version) -> DataFrame:
    return profiling.table_shapes({name: version.read(name) for name in WAREHOUSE})
