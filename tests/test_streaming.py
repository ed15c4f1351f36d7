"""Tests for streaming jobs with late data, failures and restarts. All records are synthetic."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from scullery.sources.store import TableStore
from scullery.streaming import monitors
from scullery.streaming.keyed_table import KeyedTable
from tests.support import make_dataframe, collect_sorted_rows, table


def run(job, *streams):
    job.start(*streams).awaitTermination()
    TableStore(job.spark, job.store.root.uri).current().register_views()
    return job.spark.table(job.answer)


def make_date(day_offset):
    return date(2024, 1, 1) + timedelta(day_offset)


def make_inspection(inspection_id, day_offset, **overrides):
    return {
        "inspection_id": inspection_id,
        "camis": "1",
        "inspection_date": make_date(day_offset),
        **overrides,
    }


def test_salt_counts_scale_with_restaurant_volume_and_persist_across_restarts(
    spark, tmp_path
):
    violations = [
        {"camis": camis, "is_critical": True} for camis in ["hot"] * 300 + ["cold"]
    ]
    monitors.ClosureCitations(
        spark,
        str(tmp_path),
        table(spark, "stored_violations", violations),
        citations_per_salt=10,
    )
    resumed_job = monitors.ClosureCitations(spark, str(tmp_path))
    assert collect_sorted_rows(
        make_dataframe(spark, camis=["hot", "cold"]), "camis", resumed_job.salts
    ) == [("cold", 8), ("hot", 30)]
    with pytest.raises(ValueError, match="lookback of 90 days"):
        monitors.ClosureCitations(spark, str(tmp_path), lookback_days=30)


def test_compaction_preserves_keyed_table_contents(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    keyed_table = KeyedTable("t", ["key"], compact_after=2)
    for index, key in enumerate(["a", "b", "a", "c"]):
        draft = store.begin()
        keyed_table.upsert(
            draft, make_dataframe(spark, key=[key, None], value=[index, -index])
        )
        assert len(draft.publish().parts("t")) <= 2
    assert collect_sorted_rows(store.current().read("t")) == [
        (None, -3),
        ("a", 2),
        ("b", 1),
        ("c", 3),
    ]
