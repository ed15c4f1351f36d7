"""Score document toxicity from fuzzy lexicon matches, weighted by their surrounding context."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scullery.llm.frames import (
    bounded_sample,
    select_document_bytes,
    cache_per_worker,
    settle,
    apply_text_udf,
)
from scullery.llm.lexicon import INSULTS, Lexicon, learn_lexicon, tokenize_words
from scullery.llm.logistic import fit_logistic
from scullery.llm.ragged import Ragged, hash_ranges, make_list_array
from scullery.llm.words import WordCache, Words

# Markers of direct address and of reported speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself u du dich dir dein deine tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says called calling wrote quote quoted word term insult slur "
    "sagte nannte wort dit appelé mot dijo llamó palabra".split()
)

_WINDOW_BYTES, _WINDOW_WORDS = 120, 6
_WORD = re.compile(r"\w+")
_OPEN_QUOTE = re.compile(
    r"""(?<!\w)["'“„‘«]\s?(?=\w)(?:[^"'“”‘’«»\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^\n]*?["'“”’»](?!\w)""")
_QUOTED_LINE = re.compile(r"\n> [^\n]*\Z")

# Weights for the bias and the three features. Training adjusts them; without labels they are used as is.
_DEFAULT_WEIGHTS = (-4.0, 2.0, 1.0, 1.0)
_MINHASH_SIZE = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression weights for the total score, density and diversity of its matches."""

    lexicon: Lexicon
    weights: tuple[float, ...] = _DEFAULT_WEIGHTS

    def score(self, docs: DataFrame, output_col: str = "toxicity") -> DataFrame:
        """Add ``output_col``, a toxicity score from 0 to 1 that depends only on the row's full text.

        Null and empty texts score the same as texts with no matches, and duplicate rows get equal scores.
        No shuffle is needed, regardless of text length. Empty input produces empty output. An existing
        ``output_col`` is overwritten and all other columns are preserved.
        """
        features_df = docs.withColumn(
            output_col, _feature_column(docs.sparkSession, self.lexicon)
        )
        logit = sum(
            weight * F.col(output_col)[index]
            for index, weight in enumerate(self.weights)
        )
        return features_df.withColumn(output_col, 1 / (1 + F.exp(-logit)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = INSULTS,
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a lexicon and weights on at most ``max_rows`` of the ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Labels with a null in either column or no matching document are ignored. An id with conflicting labels
    is treated as toxic, and an id with several texts uses one of them. Exact and near duplicates count once;
    otherwise every rare word in a heavily duplicated toxic text would look abusive. Without labels, the
    model falls back to ``seed_terms`` and the default weights.
    """
    examples = _drop_near_duplicates(_sample_training_examples(docs, labels, max_rows))
    lexicon = learn_lexicon(examples, seed_terms)
    texts = examples.withColumnRenamed("bytes", "text")
    rows = sorted(
        texts.select(_feature_column(docs.sparkSession, lexicon), "toxic").collect()
    )
    features = np.array([row[0] for row in rows], float).reshape(
        -1, len(_DEFAULT_WEIGHTS)
    )
    weights = fit_logistic(
        features, np.array([row[1] for row in rows], float), np.array(_DEFAULT_WEIGHTS)
    )
    return ToxicityModel(lexicon, tuple(weights.tolist()))


def context_score(before: str, after: str) -> float:
    """Return a match's context multiplier: lower for quoted or reported speech, higher for direct address."""
    context_words = {
        *_WORD.findall(before.lower())[-_WINDOW_WORDS:],
        *_WORD.findall(after.lower())[:_WINDOW_WORDS],
    }
    is_quoted = (
        _OPEN_QUOTE.search(f"{before}x") and _CLOSE_QUOTE.match(after)
    ) or _QUOTED_LINE.search(before)
    multiplier = (
        0.2
        if is_quoted
        else 1.0 if context_words.isdisjoint(SECOND_PERSON_WORDS) else 1.5
    )
    return multiplier * (
        1.0 if context_words.isdisjoint(REPORTED_SPEECH_WORDS) else 0.4
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(boolean(toxic)) AS toxic"))
    )
    sampled_labels = bounded_sample(valid_labels, max_rows, "doc_id")
    # The sample size is bounded, so it is safe to broadcast. This avoids shuffling the corpus.
    texts = select_document_bytes(docs).join(F.broadcast(sampled_labels), "doc_id")
    return settle(
        texts.groupBy("doc_id", "toxic").agg(
            F.min_by("bytes", "text_hash").alias("bytes")
        ),
        "examples",
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash value with an example that has the same label and a smaller id."""
    signature = apply_text_udf(_min_shingle_hashes, "array<long>")
    signatures = examples.withColumnRenamed("bytes", "text").select(
        "doc_id", "toxic", signature.alias("marks")
    )
    buckets = signatures.select("doc_id", "toxic", F.posexplode("marks")).groupBy(
        "toxic", "pos", "col"
    )
    min_id_counts = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    canonical_ids = settle(
        min_id_counts.filter(F.col("count") == _MINHASH_SIZE), "originals"
    )
    return examples.join(F.broadcast(canonical_ids), "doc_id", "left_semi")


def _min_shingle_hashes(texts: Ragged) -> pa.Array:
    words = Words.of(texts)
    word_offsets = words.spellings.offsets
    starts = words.starts
    shingle_ends = np.minimum(
        np.arange(len(words.spellings)) + 5, starts.offsets[starts.owners() + 1]
    )
    hashes = hash_ranges(
        words.spellings.values, word_offsets[:-1], word_offsets[shingle_ends]
    )
    signatures = np.zeros((len(texts), _MINHASH_SIZE), np.int64)
    has_words = starts.lengths > 0
    for hash_index in range(_MINHASH_SIZE):
        hashes = hashes * 0x2545F4914F6CDD1D
        signatures[has_words, hash_index] = np.minimum.reduceat(
            hashes, starts.offsets[:-1][has_words]
        )
    return make_list_array(
        pa.array(signatures.ravel()), _MINHASH_SIZE * np.arange(len(texts) + 1)
    )


def _feature_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    """Build the feature vector for ``text``: a bias term and the total score, density and diversity of matches."""

    def compute_weights(words: list[str]) -> Ragged:
        return Ragged(lexicon.weigh(words), np.arange(len(words) + 1))

    get_cache = cache_per_worker(spark, lambda: WordCache(compute_weights))
    return apply_text_udf(
        lambda texts: _compute_features(texts, get_cache()), "array<double>"
    )


def _compute_features(texts: Ragged, weight_cache: WordCache) -> pa.Array:
    words = tokenize_words(texts)
    codes, unique_words = words.coded()
    weights = weight_cache.look_up(unique_words).values[codes.values]
    matches = np.flatnonzero(weights)
    text_indices = codes.row_at(matches)
    starts = words.starts.values[matches]
    raw_bytes = texts.values.tobytes()
    ends = starts + words.spellings.lengths[matches]

    def score_match_context(
        text_start: int, start: int, end: int, text_end: int
    ) -> float:
        before = (
            b"\n" + raw_bytes[text_start:start]
            if start - text_start < _WINDOW_BYTES
            else raw_bytes[start - _WINDOW_BYTES : start]
        )
        after = raw_bytes[end : min(text_end, end + _WINDOW_BYTES)]
        return context_score(
            before.decode(errors="ignore"), after.decode(errors="ignore")
        )

    multipliers = map(
        score_match_context,
        texts.offsets[text_indices],
        starts,
        ends,
        texts.offsets[text_indices + 1],
    )
    scores = weights[matches] * np.fromiter(multipliers, float)
    total_scores = np.bincount(text_indices, scores, len(texts))
    text_word_pairs, pair_indices = np.unique(
        text_indices << 32 | codes.values[matches], return_inverse=True
    )
    max_scores = np.zeros(len(text_word_pairs))
    np.maximum.at(max_scores, pair_indices, scores)
    diversity = np.minimum(
        np.bincount(text_word_pairs >> 32, max_scores, len(texts)), 3
    )
    density = np.log1p(100 * total_scores / (codes.lengths + 20))
    features = np.column_stack(
        [np.ones(len(texts)), np.log1p(total_scores), density, diversity]
    )
    return make_list_array(
        pa.array(features.ravel()), features.shape[1] * np.arange(len(texts) + 1)
    )
