"""Define a weighted toxicity lexicon and learn one from labelled documents in any language."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.llm.frames import PART_BYTES, settle
from scullery.llm.fuzzy_trie import MAX_TERM_LENGTH, FuzzyTrie
from scullery.llm.ragged import Ragged
from scullery.llm.spans import split_batches_by_size
from scullery.llm.words import Words, ascii_lower

# Common English insults, used as seed terms when there are few or no labels.
INSULTS = (
    "arsehole asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron "
    "pathetic scum scumbag stupid trash worthless"
).split()

_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_STEM_LENGTHS = range(3, 9)
_MIN_STEM_WORDS = 3
# Minimum log-likelihood ratio for a term. About 1 in 60,000 words of the same frequency reaches it by chance.
_MIN_EVIDENCE = 11.0
# Smoothing pseudo-count: the prior weight counts as this many documents alongside the observed ones.
_PRIOR_DOCUMENTS = 2
_MISSPELLING_DISCOUNT = 0.8


@dataclass(frozen=True)
class Lexicon:
    """Toxicity weights in [0, 1] for terms and their misspellings. ``ordinary`` words are never fuzzy-matched."""

    weights: Mapping[str, float]
    misspelled: Mapping[str, float] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()

    @cached_property
    def trie(self) -> FuzzyTrie:
        return FuzzyTrie(list(self.weights))

    def misspelled_weight(self, term: str) -> float:
        return self.misspelled.get(term, _MISSPELLING_DISCOUNT * self.weights[term])

    def weigh(self, words: Sequence[str]) -> np.ndarray:
        """Return the highest match weight for each word, or 0 if it has no match."""
        terms, words, scores = (
            list(self.weights),
            [normalize_spelling(word) for word in words],
            np.zeros(len(words)),
        )
        for word_id, term_id, edits in self.trie.matches(words).tolist():
            if not edits:
                scores[word_id] = max(scores[word_id], self.weights[terms[term_id]])
            elif words[word_id] not in self.ordinary:
                scores[word_id] = max(
                    scores[word_id], self.misspelled_weight(terms[term_id])
                )
        return scores


def normalize_spelling(word: str) -> str:
    """Lowercase a word and decode leetspeak. Purely numeric words are left unchanged."""
    return (
        word.lower()
        if word.isalpha() or word.isdigit()
        else word.lower().translate(_LEETSPEAK_TABLE)
    )


def tokenize_words(texts: Ragged) -> Words:
    """Split texts into alphanumeric tokens, lowercasing ASCII. A single ``@``, ``$`` or ``*`` mid-word is kept."""
    data = ascii_lower(texts.values)
    word_mask = (
        ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
        | (data >= 0x80)
    )
    # These UTF-8 lead bytes start typographic punctuation, symbols and emoji.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        word_mask.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(width),
            False,
            mode="clip",
        )
    symbol_indices = np.flatnonzero(
        (data == ord("@")) | (data == ord("$")) | (data == ord("*"))
    )
    symbol_indices = symbol_indices[
        ~np.isin(symbol_indices, texts.offsets)
        & ~np.isin(symbol_indices + 1, texts.offsets)
    ]
    word_mask[symbol_indices] = (
        word_mask[symbol_indices - 1] & word_mask[symbol_indices + 1]
    )
    return Words.of(Ragged(data, texts.offsets), word_mask)


def learn_lexicon(
    labelled_df: DataFrame, seeds: Sequence[str] = INSULTS, max_terms: int = 5000
) -> Lexicon:
    """Extend the seed terms with the words and stems in ``bytes`` that predict the ``toxic`` label.

    Learns at most ``max_terms`` terms, ranked by log-likelihood ratio, and at most as many ordinary words.
    """
    partial_counts_df = labelled_df.mapInArrow(
        _count_document_frequencies, "word string, toxic long, clean long"
    )
    word_counts_df = settle(
        partial_counts_df.groupBy("word").agg(*_label_count_aggregates()), "vocabulary"
    )
    total_toxic, total_clean = word_counts_df.agg(*_label_count_aggregates()).first()
    if not total_toxic or not total_clean:
        return Lexicon(dict.fromkeys(seeds, 1.0))

    def estimate_weight(row, prior: float) -> float:
        """Return the smoothed fraction of a term's documents that are toxic in excess of chance."""
        excess_toxic = row.toxic - row.clean * total_toxic / total_clean
        return max(
            0.0,
            (excess_toxic + _PRIOR_DOCUMENTS * prior)
            / (row.toxic + row.clean + _PRIOR_DOCUMENTS),
        )

    top_terms_df = (
        _find_discriminative_terms(
            word_counts_df, total_toxic / (total_toxic + total_clean)
        )
        .orderBy(F.desc("evidence"), "word")
        .limit(max_terms)
    )
    weights = {
        row.word: estimate_weight(row, 0.5) for row in top_terms_df.collect()
    } | dict.fromkeys(seeds, 1.0)
    weights |= {
        row.word: estimate_weight(row, 1.0)
        for row in word_counts_df.filter(F.col("word").isin(*seeds)).collect()
    }
    lexicon = Lexicon(weights)

    candidates_df = settle(
        _find_misspelling_candidates(word_counts_df, lexicon), "misspellings"
    )
    is_ordinary = (F.col("clean") >= 2) & (F.col("clean") > F.col("toxic"))
    ordinary_df = (
        candidates_df.filter(is_ordinary)
        .select("word", "clean")
        .distinct()
        .orderBy(F.desc("clean"), "word")
    )
    term_counts_df = (
        candidates_df.filter(~is_ordinary)
        .groupBy("term")
        .agg(*_label_count_aggregates())
    )
    return replace(
        lexicon,
        misspelled={
            row.term: estimate_weight(row, lexicon.misspelled_weight(row.term))
            for row in term_counts_df.collect()
        },
        ordinary=frozenset(row.word for row in ordinary_df.take(max_terms)),
    )


def _label_count_aggregates() -> list[Column]:
    return [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies, one chunk at a time."""
    for batch, texts in split_batches_by_size(batches, PART_BYTES):
        codes, vocabulary = tokenize_words(texts).coded()
        doc_word_keys, _ = np.unique(
            codes.owners() << 32 | codes.values, return_counts=True
        )
        word_ids = doc_word_keys & (2**32 - 1)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_word_keys >> 32]
        yield pa.record_batch(
            {
                "word": pa.array(
                    [
                        normalize_spelling(word.decode(errors="replace"))
                        for word in vocabulary
                    ],
                    pa.string(),
                ),
                "toxic": np.bincount(word_ids[is_toxic], minlength=len(vocabulary)),
                "clean": np.bincount(word_ids[~is_toxic], minlength=len(vocabulary)),
            }
        )


def _find_discriminative_terms(
    word_counts_df: DataFrame, base_rate: float
) -> DataFrame:
    """Return the words and stems whose toxic rate is significantly above ``base_rate``."""
    stems = F.array(
        *(
            F.when(F.length("word") >= length, F.substring("word", 1, length))
            for length in _STEM_LENGTHS
        )
    )
    stem_counts_df = (
        word_counts_df.withColumn("stem", F.explode(F.array_compact(stems)))
        .groupBy(F.concat("stem", F.lit("*")).alias("word"))
        .agg(*_label_count_aggregates(), F.count_if(F.col("toxic") > 0).alias("forms"))
        .filter(F.col("forms") >= _MIN_STEM_WORDS)
    )
    toxic_rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    clean_log_ratio = F.coalesce(
        F.col("clean") * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    return (
        word_counts_df.filter(F.length("word") <= MAX_TERM_LENGTH)
        .unionByName(stem_counts_df.drop("forms"))
        .filter(toxic_rate > (1 + 2 * base_rate) / 3)
        .withColumn(
            "evidence", F.col("toxic") * F.log(toxic_rate / base_rate) + clean_log_ratio
        )
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )


def _find_misspelling_candidates(
    word_counts_df: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Pair each word that has no exact match in the lexicon with every ``term`` it fuzzy-matches."""
    terms, trie = list(lexicon.weights), lexicon.trie

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_ids, term_ids, edits = trie.matches(batch["word"].to_pylist()).T
            is_fuzzy = ~np.isin(word_ids, word_ids[edits == 0])
            yield batch.take(word_ids[is_fuzzy]).append_column(
                "term", pa.array(terms, pa.string()).take(term_ids[is_fuzzy])
            )

    return word_counts_df.mapInArrow(
        match_batches, "word string, toxic long, clean long, term string"
    )
