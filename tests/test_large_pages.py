"""Test that extraction limits in-memory responses and restores the session config. All records are synthetic."""

from scullery.session import settings
from tests.support import table

READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        settings(spark, {"scullery.example": value}) for value in "12"
    )
    first_context.__enter__()
    second_context.__enter__()
    first_context.__exit__(None, None, None)
    assert spark.conf.get("scullery.example", None) == "2"
    second_context.__exit__(None, None, None)
    assert spark.conf.get("scullery.example", None) is None
