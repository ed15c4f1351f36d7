from collections import Counter

import pytest

import corpus_pipeline
from scullery.llm.frames import settle
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_documents,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)

QUESTION = make_prose(7000, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = make_documents(spark, [QUESTION, None]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    make_documents(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    footer = "\nAll rights reserved by the site."
    rows = [(n, make_prose(n) + footer) for n in range(10)]
    rows += [
        (20, make_prose(20).replace(" ", " | ")),
        (21, "too short"),
        (22, make_prose(3), "mirror"),
        (23, f"{make_prose(23)} {QUESTION}"),
    ]
    docs, stage_outputs = make_documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, docs, folder), name)
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
    clean_ids = set(range(10))
    assert [set(output) - clean_ids for output in stage_outputs] == [
        {22, 23},
        {22, 23},
        {23},
        set(),
        set(),
    ]
    assert stage_outputs[-1].keys() == clean_ids
    assert all(
        (row.text, row.n_chars) == (make_prose(n), len(make_prose(n)))
        for n, row in stage_outputs[-2].items()
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [900, 901, 902, None, 2**40, -1]),
        ("line_dedup", []),
        ("simhash_near_dedup", [901, 902, None, 908]),
        ("benchmark_decontamination", []),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, folder, name, dropped
):
    docs = with_clashing_columns(make_documents(spark, edge_case_rows())).selectExpr(
        "*", "1 AS trimmed", "2 AS Overlaps"
    )
    docs = docs.withColumn("lang", docs.lang.try_cast("int").cast("string"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    if name == "packing":
        rows = result_df.filter("start = 0").collect()
    else:
        rows = result_df.collect()
        assert result_df.dtypes == docs.dtypes
        assert all(row[column] == "mine" for row in rows for column in CLASHING_NAMES)
    assert Counter(row.doc_id for row in rows) + Counter(dropped) == Counter(
        row[0] for row in edge_case_rows()
    )


def test_empty_input(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
