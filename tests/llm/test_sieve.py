import pytest
from pyspark.sql import functions as F

from scullery.llm import sieve
from scullery.llm.frames import document_key
from scullery.llm.sieve import Sieve
from tests.llm.corpus import (
    assert_every_row_once,
    make_documents,
    edge_case_rows,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("max_blocks", "most_strays"),
    [(sieve.MAX_BLOCKS, 20), (200, 1500)],
    ids=["roomy", "full"],
)
def test_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_blocks, most_strays
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    bloom_filter = Sieve.of(spark.range(10_000), F.col("id"), 10_000)
    matched_df = bloom_filter.passing(spark.range(110_000), F.col("id"))
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives <= most_strays
    assert bloom_filter.blocks.count() <= max_blocks


def test_every_row_is_either_matched_or_unmatched(spark):
    docs = with_clashing_columns(make_documents(spark, edge_case_rows())).selectExpr(
        "*", "1 AS Block", "2 AS word_0"
    )
    bloom_filter = Sieve.of(
        docs.filter("doc_id IS NULL OR doc_id = 908"), document_key(), 4
    )
    matched_df = bloom_filter.passing(docs, document_key())
    unmatched_df = bloom_filter.stopped(docs, document_key())
    assert matched_df.columns == unmatched_df.columns == docs.columns
    assert {row.doc_id for row in matched_df.collect()} == {None, 908}
    assert_every_row_once(matched_df.union(unmatched_df).collect(), edge_case_rows())


@pytest.mark.parametrize("name", ["is_known", "block"])
def test_adding_membership_flag_preserves_all_rows(spark, name):
    flagged_df = Sieve.of(spark.range(2), F.col("id"), 2).marked(
        spark.range(4), F.col("id"), name
    )
    assert flagged_df.columns == ["id", name]
    assert sorted(flagged_df.collect()) == [
        (0, True),
        (1, True),
        (2, False),
        (3, False),
    ]


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert (
        Sieve.of(spark.range(0), F.col("id"), 0)
        .stopped(spark.range(5), F.col("id"))
        .count()
        == 5
    )
