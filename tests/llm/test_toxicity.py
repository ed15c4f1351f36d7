"""Tests for toxicity scoring. All abusive text and invented-language terms are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scullery.llm.fuzzy_trie import FuzzyTrie, get_max_edits
from scullery.llm.lexicon import INSULTS, Lexicon
from scullery.llm.queries import read_table, toxicity_scores
from scullery.llm.toxicity import ToxicityModel, context_score, fit_toxicity
from tests.llm.corpus import (
    assert_every_row_once,
    collect_checked_rows,
    make_documents,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)

UNTRAINED = ToxicityModel(Lexicon(dict.fromkeys(INSULTS, 1.0)))


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def score_texts(spark, model, texts):
    return [
        row.toxicity
        for row in model.score(make_documents(spark, texts)).orderBy("doc_id").collect()
    ]


def test_trie_matches_brute_force_edit_distances():
    rng = random.Random(8)

    def make_word(min_length, max_length):
        return "".join(rng.choices("abé", k=rng.randint(min_length, max_length)))

    terms = sorted({make_word(1, 11) for _ in range(60)} | {"abb*", "é*", "ab" * 14})
    words = [make_word(0, 13) for _ in range(2500)] + [
        "ab" * size + suffix for size in (13, 14, 15, 16, 500) for suffix in ("", "z")
    ]
    expected = set()
    for term_index, term in enumerate(terms):
        for word_index, candidate in enumerate(words):
            if term.endswith("*"):
                expected |= (
                    {(word_index, term_index, 0)}
                    if candidate.startswith(term[:-1])
                    else set()
                )
            elif abs(len(term) - len(candidate)) <= 2 and (
                edits := edit_distance(candidate, term)
            ) <= get_max_edits(term):
                expected.add((word_index, term_index, edits))
    assert sorted(map(tuple, FuzzyTrie(terms).matches(words).tolist())) == sorted(
        expected
    )
    assert {edits for _, _, edits in expected} == {0, 1, 2}
    assert len(FuzzyTrie([]).matches(["any"])) == len(FuzzyTrie(terms).matches([])) == 0


def test_context_score_distinguishes_quotation_from_abuse():
    baseline = context_score("what an ", " indeed")
    assert (
        context_score("you are an ", "!")
        > baseline
        == context_score("it's an ", " isn't it")
    )
    assert context_score('"Hello" to the ', ' and "bye"') == baseline
    for before, after in (
        ('a "', '" here'),
        ("a “total ", ", really” here"),
        ("\n> some ", ""),
        ("the word ", " is rude"),
    ):
        assert context_score(before, after) < baseline / 2


def test_flags_misspelled_abuse_but_not_quoted_abuse(spark):
    abusive = [
        "You stupid idiot, you loser.",
        "You stuupid 1d10t, you lo$er.",
        "you w*rthles moronn",
    ]
    harmless = [
        'The report said "stupid idiot" and "loser" were written on the wall.',
        "A scummy pond.",
        make_prose(1),
    ]
    scores = score_texts(spark, UNTRAINED, abusive + harmless)
    assert [score >= 0.5 for score in scores] == [True] * 3 + [False] * 3


def test_handles_edge_cases_and_flags_abuse_at_end_of_long_text(spark):
    rows = [
        (1, make_prose(903, 60_000) + " you worthless stupid idiot"),
        *edge_case_rows(),
    ]
    actual = collect_checked_rows(
        UNTRAINED.score(with_clashing_columns(make_documents(spark, rows))), "toxicity"
    )
    assert_every_row_once(actual, rows)
    assert all(
        0 < score < 1 and (score >= 0.5) == (doc_id == 1) for doc_id, _, score in actual
    )
    assert len({score for doc_id, _, score in actual if doc_id != 1}) == 1


def test_learns_new_terms_without_overfitting_to_near_duplicates(spark):
    terms = ["grobnak", "skwelch", "vrämdük", "plonzer"]
    toxic = [
        f"{make_prose(n, 40)} {terms[n % 4]} {make_prose(n + 1000, 20)} {terms[n // 4 % 4]}"
        for n in range(40)
    ]
    toxic += [
        f"{make_prose(5000, 400)} aubergine grobnak skwelch copy{n}" for n in range(30)
    ]
    clean = [
        f"{make_prose(n + 2000, 60)} {'crash closer' * (n % 9 == 0)}"
        for n in range(400)
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*enumerate(toxic + clean), *edge_case_rows()])
    )
    labels = [(n, int(n < len(toxic))) for n in range(470)] + [
        (0, 0),
        (None, 1),
        (900, 0),
        (901, None),
        (906, 0),
        (999, 1),
    ]
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    suffixes = [
        "grobnak plonzer",
        "GROBNACK VRÄMDUK",
        "aubergine aubergine aubergine",
        "crash closer crash",
    ]
    scores = score_texts(
        spark, model, [f"{make_prose(9000, 50)} {suffix}" for suffix in suffixes]
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_empty_labels_and_empty_input(spark):
    empty_df = make_documents(spark, [])
    model = fit_toxicity(empty_df, empty_df.withColumn("toxic", F.lit(1)))
    assert model == UNTRAINED and model.score(empty_df).collect() == []


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = read_table(spark, sample_dir, "labels")
    rows = toxicity_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert np.mean([row.predicted == row.toxic for row in rows if row.held_out]) >= 0.92

    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").select("doc_id", "text").repartition(
        4
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = dict(
        toxicity_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert all(rerun_scores[row.doc_id] == pytest.approx(row.score) for row in rows)
