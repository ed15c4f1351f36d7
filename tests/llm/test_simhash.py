import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from scullery.llm.queries import read_table, simhash_components
from scullery.llm.simhash import (
    TILE_SIZE,
    find_close_pairs,
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return groups


def all_close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force(rows):
    fingerprints = [fingerprint(row[1]) for row in rows]
    groups = components(fingerprints, all_close_pairs(set(fingerprints), 2))
    for row, simhash in zip(rows, fingerprints):
        ids = [
            other[0]
            for other, other_simhash in zip(rows, fingerprints)
            if other_simhash in groups[simhash] and other[0] is not None
        ]
        yield row[0], simhash, min(ids, default=None)


@pytest.fixture
def rows():
    original = make_prose(1, 3000)
    edited_rows = [
        (10 + n, original[: 100 * n] + " changed " + original[100 * n :])
        for n in range(12)
    ]
    return [
        *edited_rows,
        (3, original.upper()),
        (None, original),
        (4, "One"),
        (5, "one two"),
        (6, "É"),
        (7, "é"),
        *edge_case_rows(),
    ]


def test_matches_brute_force_on_edge_cases(spark, rows):
    actual = find_near_duplicate_groups(
        with_clashing_columns(make_documents(spark, rows))
    ).collect()
    actual_unsigned = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert Counter(actual_unsigned) == Counter(brute_force(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 3}) > 1


def test_keeps_one_row_per_duplicate_group(spark, rows):
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        (doc_id, simhash)
        for doc_id, simhash, component_id in brute_force(rows)
        if doc_id == component_id
    }
    assert Counter(
        (row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()
    ) == Counter(representatives)


@pytest.mark.parametrize(
    ("radius", "shard_prints"), [(2, 10_000), (2, 150), (3, 400), (0, 400)]
)
def test_bucketing_and_sharding_preserve_connected_components(
    spark, radius, shard_prints
):
    rng, fingerprints = random.Random(radius), [0]
    for _ in range(1500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    nodes = np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    edges = build_hamming_edges(
        spark.createDataFrame(list(zip(nodes)), "node long"), radius, shard_prints
    ).collect()
    assert components(nodes, edges) == components(nodes, all_close_pairs(nodes, radius))


def test_skips_tiles_with_distant_popcounts():
    sparse = np.arange(TILE_SIZE, dtype=np.int64)
    assert len(list(find_close_pairs(np.concatenate([sparse, ~sparse]), None, 2))) == 2
    assert not list(find_close_pairs(sparse, ~sparse, 2))


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id in brute_force(docs)
    ]
    assert sorted(simhash_components(spark, sample_dir).collect()) == sorted(expected)
