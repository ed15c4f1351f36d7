"""Train a text quality classifier from trusted examples and an unlabelled crawl, with no negative labels.

The crawl is a mixture of high-quality (positive) and low-quality (negative) text. Given the class prior,
the negative-class loss is estimated by subtracting the trusted examples' weighted loss from the crawl's.
Training minimizes the resulting risk while keeping that difference non-negative (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", 2017). The prior comes from best-bin
estimation (Garg et al., "Mixture proportion estimation and PU learning", 2021).
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.llm.frames import (
    bounded_sample,
    select_with_document_key,
    settle,
    apply_text_udf,
)
from scullery.llm.logistic import fit_logistic, sigmoid
from scullery.llm.ragged import Ragged, make_list_array
from scullery.llm.words import Words, byte_counts, repeated_ngram_mask

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "separators": b"|/\\_~^=+",
    "symbols": b"#*$%&@",
    "line_breaks": b"\n",
    "controls": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_phrases",
    "commonest_word",
)

# Smoothing terms added to the text length, so that very short texts do not produce extreme ratios.
_CALMING_WORDS, _CALMING_BYTES = 5, 30
# The absolute z-score, relative to trusted text, at which a feature's anomaly score reaches 0.5.
_HALF_WAY = 4.0
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A linear model of how far each feature lies above or below its trusted mean. The first weight is the bias."""

    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    prior: float = 0.5

    def features(self, raw_features: np.ndarray) -> np.ndarray:
        z_scores = (raw_features - self.centres) / self.scales
        anomaly_scores = z_scores**2 / (z_scores**2 + _HALF_WAY**2)
        return np.hstack(
            [
                np.ones((len(z_scores), 1)),
                anomaly_scores * (z_scores > 0),
                anomaly_scores * (z_scores <= 0),
            ]
        )

    def score(self, raw_features: Column) -> Column:
        """Compute a quality score in [0, 1] from the output of ``extract_text_features``."""
        bias, (high_weights, low_weights) = (
            F.lit(float(self.weights[0])),
            self.weights[1:].reshape(2, -1).tolist(),
        )
        terms = []
        for index, (mean, scale) in enumerate(
            zip(self.centres.tolist(), self.scales.tolist())
        ):
            z_score = (raw_features[index] - mean) / scale
            terms.append(
                F.when(z_score > 0, high_weights[index]).otherwise(low_weights[index])
                * z_score**2
                / (z_score**2 + _HALF_WAY**2)
            )
        return 1 / (1 + F.exp(-sum(terms, bias)))


def extract_text_features() -> Column:
    """Compute the ``FEATURE_NAMES`` ratios over the full ``text``, as an array. All are 0 for null or empty text."""
    return apply_text_udf(_compute_features, "array<double>")


def score_quality(
    docs: DataFrame, trusted_df: DataFrame, max_rows: int = 20_000
) -> tuple[DataFrame, QualityModel]:
    """Train with the ids in ``trusted_df`` as positives; return each row's ``doc_id`` and ``score``, and the model.

    Scores depend only on the text. The class prior is estimated over all documents. The weights are
    fitted on hash-based samples of at most ``max_rows`` trusted and ``max_rows`` unlabelled rows, of
    which only the features are collected to the driver. Texts are read once and never shuffled.

    Null text is scored as empty, long text is not truncated, and duplicate rows are each scored; identical
    texts get identical scores. Null ids are never trusted, and duplicate trusted ids have no effect. With
    no trusted documents, every score is 0.5. Extra columns are ignored, and empty input produces no rows.
    """
    features_df = select_with_document_key(docs, statistics=extract_text_features())
    labels_df = (
        trusted_df.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    training_df = settle(
        features_df.join(labels_df, "doc_id", "left").fillna(False, "trusted"),
        "statistics",
    )
    model = _fit_model(training_df, max_rows)
    return (
        training_df.select("doc_id", model.score(F.col("statistics")).alias("score")),
        model,
    )


def _fit_model(training_df: DataFrame, max_rows: int) -> QualityModel:
    positives, unlabelled = (
        _sample_features(df, max_rows)
        for df in (training_df.filter("trusted"), training_df)
    )
    zero_weights = np.zeros(1 + 2 * len(FEATURE_NAMES))
    if not len(positives):
        return QualityModel(
            np.zeros(len(FEATURE_NAMES)), np.ones(len(FEATURE_NAMES)), zero_weights
        )
    model = QualityModel(
        positives.mean(axis=0), positives.std(axis=0) + 0.005, zero_weights
    )
    positives = model.features(positives)
    unlabelled = model.features(unlabelled)

    is_trusted = np.arange(len(positives) + len(unlabelled)) < len(positives)
    discriminator = replace(
        model,
        weights=fit_logistic(
            np.vstack([positives, unlabelled]), is_trusted, zero_weights
        ),
    )
    bins = training_df.groupBy(
        F.floor(discriminator.score(F.col("statistics")) * _SCORE_BINS).alias("bin")
    )
    counts = np.array(
        sorted(bins.agg(F.count_if("trusted"), F.count("*")).collect(), reverse=True)
    )
    prior = estimate_class_prior(counts[:, 1], counts[:, 2])
    return replace(
        model, weights=minimise_risk(positives, unlabelled, prior), prior=prior
    )


def _sample_features(df: DataFrame, limit: int) -> np.ndarray:
    feature_rows = (
        bounded_sample(df, limit, "doc_id", "text_hash").select("statistics").collect()
    )
    return np.array(feature_rows, float).reshape(-1, len(FEATURE_NAMES))


def estimate_class_prior(trusted_counts: np.ndarray, all_counts: np.ndarray) -> float:
    """Estimate the positive fraction of the corpus from histograms of a trusted-vs-all score, highest bin first.

    Above a threshold that only positives pass, the corpus fraction divided by the trusted fraction is the prior.
    The threshold is chosen to minimize the upper confidence bound of that ratio.
    """
    trusted_fraction, corpus_fraction = (
        np.cumsum(counts) / counts.sum() for counts in (trusted_counts, all_counts)
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (trusted_counts, all_counts)
    )
    trusted_fraction, corpus_fraction = (
        trusted_fraction[trusted_fraction > 0],
        corpus_fraction[trusted_fraction > 0],
    )
    best_bin = np.argmin((corpus_fraction + error_bound) / trusted_fraction)
    return float(min(1, corpus_fraction[best_bin] / trusted_fraction[best_bin]))


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, n_steps: int = 600
) -> np.ndarray:
    """Fit weights that minimize the non-negative PU risk under the sigmoid loss, using Adam.

    When the estimated negative-class risk drops below zero, the model is overfitting, so that step
    performs gradient ascent on this risk instead.
    """
    learning_rate = 0.1
    weight_decay = 1e-5
    betas = np.array([[0.9], [0.999]])
    weights, moments = np.zeros(positives.shape[1]), np.zeros((2, positives.shape[1]))

    def compute_mean_score_and_grad(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ weights)
        return scores.mean(), features.T @ (scores * (1 - scores)) / len(scores)

    for step in range(1, n_steps + 1):
        (positive_score, positive_grad), (unlabelled_score, unlabelled_grad) = (
            compute_mean_score_and_grad(positives),
            compute_mean_score_and_grad(unlabelled),
        )
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        grad = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        ) + weight_decay * weights
        moments = betas * moments + (1 - betas) * [grad, grad**2]
        first_moment, second_moment = moments / (1 - betas**step)
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
    return weights


def _compute_features(texts: Ragged) -> pa.Array:
    counts = byte_counts(texts)
    words = Words.of(texts)
    codes, _ = words.coded()
    doc_indices = codes.owners()
    word_lengths = words.spellings.lengths
    doc_word_keys = doc_indices << 32 | codes.values
    unique_keys, frequencies = np.unique(doc_word_keys, return_counts=True)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, unique_keys >> 32, frequencies)

    masks = [
        word_lengths <= 3,
        word_lengths > 20,
        np.diff(doc_word_keys, prepend=-1) == 0,
        repeated_ngram_mask(codes, 3),
    ]
    word_ratios = (
        np.column_stack([*map(codes.sums, masks), max_frequencies])
        / (codes.lengths + _CALMING_WORDS)[:, None]
    )
    byte_class_counts = np.column_stack(
        [
            counts[:, list(byte_values)].sum(axis=1)
            for byte_values in _BYTE_CLASSES.values()
        ]
    )
    features = np.hstack(
        [byte_class_counts / (texts.lengths + _CALMING_BYTES)[:, None], word_ratios]
    )
    return make_list_array(
        pa.array(features.ravel()), len(FEATURE_NAMES) * np.arange(len(texts) + 1)
    )
