import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scullery.llm.packing import (
    ContextTiers,
    balance_steps,
    pack_documents,
    plan_sequences,
    split_into_pieces,
)
from scullery.llm.queries import TRAINING_VOCABULARY, packed_pieces, read_table
from scullery.llm.ragged import Ragged
from scullery.llm.vocabulary import Vocabulary, resolve_vocabulary_path
from scullery.llm.words import WordCache
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def tokenized(texts, vocabulary_name=TRAINING_VOCABULARY):
    encodings = Tokenizer.from_file(
        resolve_vocabulary_path(vocabulary_name)
    ).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous and fit the context window."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and 0 < piece.length <= piece.context - piece.offset
        )
        lengths[piece.sequence_id] += piece.length
    return lengths


@pytest.mark.parametrize("name", [TRAINING_VOCABULARY, "byte_bpe_50k.json"])
def test_fast_path_encoding_matches_reference_tokenizer(name):
    rng = random.Random(9)
    fragments = [
        *map(chr, range(0x180)),
        *" \n.,'" * 20,
        *"abest" * 30,
        "'s",
        "'ll",
        "<|endoftext|>",
        *"ΣİJ̌́ 漢🙂",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(4000)),
    ]
    ids = Vocabulary(resolve_vocabulary_path(name)).encode(
        Ragged.of_bytes(pa.array(texts))
    )
    assert [
        row.tolist() for row in np.split(ids.values, ids.offsets[1:-1])
    ] == tokenized(texts, name)


def test_word_cache_returns_correct_values_when_full():
    cache = WordCache(
        lambda words: Ragged.of_lists([word.encode() for word in words], np.uint8), 3000
    )
    rng = random.Random(1)
    for _ in range(30):
        words = [str(number).encode() for number in rng.sample(range(200), 25)]
        assert cache.look_up(np.array(words, object)).to_binary().to_pylist() == words


def test_plan_fills_whole_steps_from_shorter_tiers_with_few_splits():
    tiers = ContextTiers()
    lengths = np.random.default_rng(1).lognormal(6.4, 1, 3000).astype(int) + 1
    plan = plan_sequences(lengths.tolist(), tiers)
    assert all(
        sum(length for _, _, length in pieces) == context
        for context, pieces in plan[:-1]
    )
    sequences_per_tier = Counter(context for context, _ in plan)
    assert sequences_per_tier.keys() == set(tiers.contexts)
    assert all(
        count % tiers.per_step(context) == 0
        for context, count in sequences_per_tier.items()
        if context != plan[-1][0]
    )
    assert any(
        context == 4096 and lengths[pieces[-1][0]] <= 512 for context, pieces in plan
    )
    assert sum(len(pieces) for _, pieces in plan) < 1.1 * np.ceil(lengths / 4096).sum()


def test_each_step_balances_tokens_and_cost_across_ranks():
    contexts = np.repeat([4096, 1024], [80, 320])
    costs = np.random.default_rng(1).uniform(0.3, 1, 400) * contexts**2
    steps, ranks = balance_steps(contexts, costs, ContextTiers())
    for step in np.unique(steps):
        in_step = steps == step
        assert (
            len(set(contexts[in_step])) == 1
            and np.bincount(ranks[in_step], contexts[in_step]).tolist() == [4096] * 8
        )
        assert (
            np.bincount(ranks[in_step], costs[in_step]).max()
            < 1.2 * costs[in_step].sum() / 8
        )


def test_edge_cases_round_trip_regardless_of_row_order_and_partitioning(spark):
    rows = (
        [(n, make_prose(n, 5 * n)) for n in range(120)]
        + edge_case_rows()
        + [(700, make_prose(700, 400))] * 90
    )

    def pack(docs):
        return split_into_pieces(
            pack_documents(
                docs, TRAINING_VOCABULARY, 2, ContextTiers((64, 256), ranks=2), 40_000
            )
        ).collect()

    pieces = pack(with_clashing_columns(make_documents(spark, rows)))
    sequence_lengths(pieces)
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    tokenized_rows = zip(rows, tokenized([row[1] for row in rows]))
    assert packed_tokens == Counter(
        (row[0], len(ids) + 1, *token)
        for row, ids in tokenized_rows
        for token in enumerate([*ids, 2])
    )
    assert Counter(pack(make_documents(spark, rows[::-1], 7))) == Counter(pieces)


def test_empty_input(spark):
    assert (
        pack_documents(make_documents(spark, []), TRAINING_VOCABULARY, 2).collect()
        == []
    )


def test_job_packs_every_token_once_with_little_padding(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    pieces = packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc, ids in zip(docs, tokenized([doc.text for doc in docs])):
        ids, offset = np.array([*ids, 2], "<u4"), 0
        for piece in pieces_by_doc[doc.doc_id]:
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                offset,
                len(ids),
                crc32(ids[offset : offset + piece.length]),
            )
            offset += piece.length
        assert offset == len(ids)
    lengths = sequence_lengths(pieces).values()
    assert sum(
        4096 - length for length in lengths if length.bit_count() > 1
    ) < 0.005 * sum(lengths)
