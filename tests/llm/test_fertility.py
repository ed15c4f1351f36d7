import base64
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from scullery.llm.fertility import SCRIPT_THRESHOLDS, evaluate_fertility
from scullery.llm.queries import fertility_verdicts, read_table
from scullery.llm.vocabulary import resolve_vocabulary_path
from tests.llm.corpus import (
    WORDS,
    assert_every_row_once,
    collect_checked_rows,
    make_documents,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(7)
    rows = [
        (
            n,
            "".join(
                rng.choices(["a", "b ", " ", "\n", "\r", "|", "é", "\x1c", " "], k=n)
            ),
        )
        for n in range(200)
    ]
    rows += edge_case_rows()
    actual = collect_checked_rows(
        evaluate_fertility(with_clashing_columns(make_documents(spark, rows)), "lang"),
        "fertility",
    )
    assert_every_row_once(actual, rows)
    model = sentencepiece.SentencePieceProcessor(
        model_file=resolve_vocabulary_path("piece_bpe_32k.model")
    )
    for _, text, result in actual:
        assert result[:5] == base_measures(text)
        assert result.base_failed == (
            result.n_words < 50 or 2 * result.n_repeat_words > result.n_words
        )
        assert result.kept == (result.reason is None) and not (
            result.kept and result.base_failed
        )
        tokens = [
            token for word in WORD.findall(text or "") for token in model.encode(word)
        ]
        collisions = sum(count * (count - 1) for count in Counter(tokens).values())
        assert result.n_tokens == len(tokens)
        assert result.fallback_share == pytest.approx(
            sum(map(model.is_byte, tokens)) / max(1, len(tokens))
        )
        assert result.token_entropy == pytest.approx(
            math.log2((len(tokens) * (len(tokens) - 1) + 1) / (collisions + 1))
        )


def test_reports_rejection_reason_for_each_failure_type(spark):
    rng = random.Random(1)
    # The low-quality samples are intentionally corrupted.
    expected_reasons = {
        make_prose(1): None,
        make_prose(2, 50): None,
        make_prose(3, 49): "too_short",
        make_prose(4, 30) + " " + make_prose(4, 30): "repetitive",
        " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(80)
        ): "fertility",
        make_prose(5).upper().replace(" ", "!!? "): "fertility",
        " | ".join(WORDS): "low_entropy",
        make_prose(7).replace(" ", " \U0001fae0"): "byte_fallback",
    }
    actual = evaluate_fertility(make_documents(spark, list(expected_reasons))).collect()
    assert {row.text: row.fertility.reason for row in actual} == expected_reasons


def test_uses_language_thresholds_with_fallback_to_script(spark):
    greek = "επιτροπή συνεδρίασε την Τρίτη για να συζητήσει τον νέο προϋπολογισμό και συμφώνησε αναβάλει ψηφοφορία"
    docs = make_documents(
        spark, [" ".join(random.Random(1).choices(greek.split(), k=80))] * 3
    )
    docs = docs.withColumn(
        "lang", F.array(F.lit(None), F.lit("el"), F.lit("STRICT"))[F.col("doc_id")]
    )
    result_df = evaluate_fertility(
        docs, "lang", bands={**SCRIPT_THRESHOLDS, "strict": SCRIPT_THRESHOLDS["latin"]}
    ).orderBy("doc_id")
    assert result_df.select("fertility.script", "fertility.kept").collect() == [
        ("greek", True),
        ("greek", True),
        ("greek", False),
    ]


def test_alternate_vocabulary_and_empty_input(spark):
    result_df = evaluate_fertility(
        make_documents(
            spark, [make_prose(1), make_prose(7).replace(" ", " \U0001fae0")]
        ),
        vocabulary="byte_bpe_50k.json",
    )
    assert [row.fertility.reason for row in result_df.orderBy("doc_id").collect()] == [
        None,
        "byte_fallback",
    ]
    assert evaluate_fertility(make_documents(spark, [])).collect() == []


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_dir):
    result_df = fertility_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    rows = result_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(row[1:6] == base_measures(row.text) for row in rows)
    high_quality_kept, low_quality_kept = (
        [row.kept for row in rows if row.quality == label and not row.base_failed]
        for label in (1, 0)
    )
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)
