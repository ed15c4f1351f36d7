"""Flag low-quality text whose statistics under a public tokenizer are abnormal for its language or script.

Gibberish, all-caps and symbol-heavy text produce many tokens per letter, broken encodings trigger
byte fallback, and lists or spam have low token diversity.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.llm.frames import cache_per_worker, apply_text_udf
from scullery.llm.ragged import Ragged, factorize_keys, make_struct_array
from scullery.llm.vocabulary import Vocabulary, resolve_vocabulary_path
from scullery.llm.words import Words, byte_counts, repeated_ngram_mask, is_space


class FertilityThresholds(NamedTuple):
    """Inclusive bounds on the tokenizer metrics of natural text."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


# Thresholds for a 32,000-piece vocabulary with byte fallback, keyed by script, with per-language overrides.
SCRIPT_THRESHOLDS = {
    "latin": FertilityThresholds(1.5, 7.0, 0.15, 4.8),
    "cyrillic": FertilityThresholds(1.2, 5.0, 0.15, 4.8),
    "greek": FertilityThresholds(0.55, 3.0, 0.25, 3.3),
    "hebrew": FertilityThresholds(0.55, 3.0, 0.25, 3.0),
    "arabic": FertilityThresholds(0.55, 3.0, 0.3, 3.0),
    "indic": FertilityThresholds(0.25, 3.0, 1.0, 2.0),
    "cjk": FertilityThresholds(0.5, 3.0, 0.6, 4.5),
    "hangul": FertilityThresholds(0.4, 3.0, 0.6, 3.2),
    "other": FertilityThresholds(0.2, 7.0, 1.0, 2.0),
    "vi": FertilityThresholds(0.85, 4.0, 0.25, 4.5),
}

# The UTF-8 lead bytes of each script's letters. Lead bytes of punctuation, symbols and emoji are excluded.
_LEAD_BYTES = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCB)],
    "cyrillic": [*range(0xD0, 0xD5)],
    "greek": [0xCE, 0xCF],
    "hebrew": [0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "indic": [0xE0],
    "cjk": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
    "other": [0xD5, 0xD6, *range(0xDC, 0xE0), 0xE1],
}
_SYMBOLS, _DIGITS = list(b"#*$%&|<>"), list(b"0123456789")

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, n_tokens long, chars_per_token double, fallback_share double, token_entropy double"""


def evaluate_fertility(
    docs: DataFrame,
    language: Column | str | None = None,
    vocabulary: str = "piece_bpe_32k.model",
    bands: Mapping[str, FertilityThresholds] = SCRIPT_THRESHOLDS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    output: str = "fertility",
) -> DataFrame:
    """Add a struct column ``output`` with text quality metrics, a ``kept`` flag and any rejection ``reason``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in repeated trigrams. ``base_failed`` is true if a text has too few
    words or too many repeated words.

    The words are then tokenized, so whitespace has no effect. ``chars_per_token`` counts letters and
    digits, ``fallback_share`` is the fraction of byte-fallback tokens, and ``token_entropy`` is the
    collision entropy in bits. All must be within the thresholds in ``bands`` for ``language``. If the
    language is null or has no entry, the ``script`` with the most letters is used; ties go to Latin.

    Null or empty text has all-zero metrics and is rejected as too short. Rows of any length are
    evaluated independently and without a shuffle, so duplicate rows get the same result and IDs are
    not used. Empty input gives empty output. An existing ``output`` column is replaced and all other
    columns pass through.
    """
    path = resolve_vocabulary_path(vocabulary)
    get_vocabulary = cache_per_worker(docs.sparkSession, lambda: Vocabulary(path))
    language_code = F.lower(
        F.lit(None).cast("string") if language is None else language
    )
    metrics_expr = apply_text_udf(
        lambda texts: _compute_metrics(texts, get_vocabulary()), _METRICS_SCHEMA
    )
    metrics_df = docs.withColumn(
        output, F.struct(metrics_expr.alias("found"), language_code.alias("language"))
    )

    metrics = F.col(output)["found"]
    thresholds_map = F.create_map(
        *(
            expr
            for name, thresholds in bands.items()
            for expr in (F.lit(name), _thresholds_to_struct(thresholds))
        )
    )
    thresholds = F.coalesce(
        *(
            F.try_element_at(thresholds_map, key)
            for key in (F.col(output)["language"], metrics["script"])
        )
    )
    is_short = metrics["n_words"] < min_words
    is_repetitive = (
        100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
    )
    reason = (
        F.when(is_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(
            metrics["fallback_share"] > thresholds["max_fallback_share"],
            "byte_fallback",
        )
        .when(
            ~metrics["chars_per_token"].between(
                thresholds["min_chars_per_token"], thresholds["max_chars_per_token"]
            ),
            "fertility",
        )
        .when(metrics["token_entropy"] < thresholds["min_entropy"], "low_entropy")
    )
    result = metrics.withField("base_failed", is_short | is_repetitive).withField(
        "kept", reason.isNull()
    )
    return metrics_df.withColumn(output, result.withField("reason", reason))


def _thresholds_to_struct(thresholds: FertilityThresholds) -> Column:
    return F.struct(
        *(
            F.lit(float(limit)).alias(name)
            for name, limit in thresholds._asdict().items()
        )
    )


def _compute_metrics(texts: Ragged, vocabulary: Vocabulary) -> pa.StructArray:
    word_ids, unique_words = Words.of(texts).coded()
    tokens = vocabulary.encode_words(word_ids, unique_words)
    byte_histogram = byte_counts(texts)
    byte_values = np.arange(256)
    letter_counts = np.column_stack(
        [
            byte_histogram[:, lead_bytes].sum(axis=1)
            for lead_bytes in _LEAD_BYTES.values()
        ]
    )
    n_tokens = np.maximum(tokens.lengths, 1)
    return make_struct_array(
        n_words=word_ids.lengths,
        word_chars=byte_histogram[
            :, ~is_space(byte_values) & (byte_values & 0xC0 != 0x80)
        ].sum(axis=1),
        n_symbols=byte_histogram[:, _SYMBOLS].sum(axis=1),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=word_ids.sums(repeated_ngram_mask(word_ids, 3)),
        script=pa.array(list(_LEAD_BYTES)).take(letter_counts.argmax(axis=1)),
        n_tokens=tokens.lengths,
        chars_per_token=(
            letter_counts.sum(axis=1) + byte_histogram[:, _DIGITS].sum(axis=1)
        )
        / n_tokens,
        fallback_share=tokens.sums(vocabulary.is_byte[tokens.values]) / n_tokens,
        token_entropy=_compute_collision_entropy(tokens),
    )


def _count_duplicate_lines(texts: Ragged) -> np.ndarray:
    lines = Words.of(texts, texts.values != ord("\n"))
    has_word = lines.spellings.sums(~is_space(lines.spellings.values)) > 0
    row_indices = lines.starts.owners()[has_word]
    line_ids = factorize_keys(
        row_indices,
        lines.spellings.to_binary().dictionary_encode().indices.to_numpy()[has_word],
    )
    first_occurrences = np.unique(line_ids, return_index=True)[1]
    return np.bincount(np.delete(row_indices, first_occurrences), minlength=len(texts))


def _compute_collision_entropy(tokens: Ragged) -> np.ndarray:
    """Estimate each row's token collision entropy in bits. Unlike Shannon entropy, it is not biased by length."""
    row_token_keys, counts = np.unique(
        tokens.owners() << 32 | tokens.values, return_counts=True
    )
    collisions = np.bincount(row_token_keys >> 32, counts * (counts - 1.0), len(tokens))
    return np.log2((tokens.lengths * (tokens.lengths - 1.0) + 1) / (collisions + 1))
