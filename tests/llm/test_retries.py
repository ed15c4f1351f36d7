"""A task retried after executor loss must emit the same rows, even if its input arrives in a different order.

Otherwise the next stage would mix the output of two attempts and drop or duplicate rows.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from scullery.llm.chunk_dedup import ChunkingConfig, deduplicate_chunks_locally
from scullery.llm.frames import select_document_bytes, settle
from scullery.llm.suffix_dedup import deduplicate_pieces_locally
from scullery.session import settings
from tests.llm.corpus import make_documents, make_prose


def chunks_of(docs):
    return deduplicate_chunks_locally(docs, ChunkingConfig())


def pieces_of(docs):
    return deduplicate_pieces_locally(
        select_document_bytes(docs).withColumn("origin", F.lit(0)),
        length=400,
        anchor_length=100,
    )


@pytest.mark.parametrize("step", [chunks_of, pieces_of])
def test_task_output_is_independent_of_input_order(spark, step):
    rows = [
        (n % 25 or None, f"{make_prose(n % 30, 20)} {make_prose(1000 + n % 3)}")
        for n in range(40)
    ]
    docs = make_documents(spark, rows + rows[:5], partitions=1)

    def run_attempt(seed):
        reordered_df = settle(
            docs.sortWithinPartitions(F.xxhash64(F.lit(seed), "doc_id", "text")),
            "arrived",
        )
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
            return Counter(step(reordered_df).collect())

    first_output = run_attempt(1)
    assert {row.digest is None for row in first_output} == {True, False}
    assert run_attempt(2) == first_output
