import random
from itertools import pairwise

import pyarrow as pa
import pytest
import xxhash

from scullery.llm.chunk_dedup import GEAR_TABLE, ChunkingConfig, drop_repeated_chunks
from scullery.llm.queries import repeated_chunks
from scullery.llm.ragged import Ragged
from tests.llm.corpus import (
    assert_every_row_once,
    collect_checked_rows,
    make_documents,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def reference_chunks(data: bytes, chunking: ChunkingConfig):
    content_boundaries, rolling_hash = [0], 0
    for position, byte in enumerate(data):
        is_boundary = (
            rolling_hash >> 16 - chunking.mask_bits == 0 and byte & 0xC0 != 0x80
        )
        if is_boundary and position - content_boundaries[-1] >= chunking.min_size:
            content_boundaries.append(position)
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
    cuts = [
        cut
        for start, end in pairwise([*content_boundaries, len(data)])
        for cut in range(start, end, chunking.max_size)
    ]
    cuts = [
        next(pos for pos in range(cut, -1, -1) if data[pos] & 0xC0 != 0x80)
        for cut in cuts
    ]
    return list(pairwise([*cuts, len(data)]))


def brute_force(rows, min_run=150):
    def sort_key(row):
        text_hash = (
            42
            if row[1] is None
            else int.from_bytes(xxhash.xxh64_digest(row[1].encode(), 42), signed=True)
        )
        return row[0] is None, row[0] or 0, text_hash

    seen, results = set(), {}
    for doc_id, text in sorted({row[:2] for row in rows}, key=sort_key):
        data, runs = (text or "").encode(), []
        for start, end in reference_chunks(data, ChunkingConfig()):
            if data[start:end] in seen:
                runs.append(
                    (runs.pop()[0] if runs and runs[-1][1] == start else start, end)
                )
            seen.add(data[start:end])
        runs = [(start, end) for start, end in runs if end - start >= min_run]
        bounds = [0, *(bound for run in runs for bound in run), len(data)]
        results[doc_id, text] = (
            runs,
            b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        )
    return results


@pytest.mark.parametrize("chunking", [ChunkingConfig(), ChunkingConfig(32, 7, 64)])
def test_chunk_boundaries_match_reference_gear_hash(chunking):
    texts = [
        "",
        make_prose(1, 900),
        "",
        "a" * 700,
        "漢🙂é" * 300,
        "x",
        "".join(random.Random(2).choices("aé漢🙂 ", k=3000)),
        "",
    ]
    batch = Ragged.of_bytes(pa.array(texts))
    starts = [
        offset + start
        for text, offset in zip(texts, batch.offsets)
        for start, _ in reference_chunks(text.encode(), chunking)
    ]
    assert chunking.cuts(batch).tolist() == [*starts, len(batch.values)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_matches_brute_force_on_edge_cases_across_partition_counts(spark, partitions):
    passage = make_prose(1000, 80)
    rows = [
        (n, f"{make_prose(n, n)} {passage if n % 3 else ''} {make_prose(n + 500, 20)}")
        for n in range(40)
    ]
    rows += [
        (50, passage * 3),
        (51, "ü" * 2000),
        (7, passage + " again"),
        (None, passage),
        *edge_case_rows(),
    ]
    actual = collect_checked_rows(
        drop_repeated_chunks(
            with_clashing_columns(make_documents(spark, rows, partitions))
        ),
        "deduplicated",
    )
    expected = brute_force(rows)
    assert_every_row_once(actual, rows)
    assert all(
        tuple(result) == expected[doc_id, text] for doc_id, text, result in actual
    )
    assert all(
        len(result.kept.decode()) <= len(text or "") for _, text, result in actual
    )


def test_removes_shifted_duplicates_and_keeps_first_occurrence(spark):
    passage = make_prose(1, 200)
    texts = [
        passage,
        "Now " + passage,
        passage[:600] + " inserted " + passage[600:],
        make_prose(2, 200),
    ]
    kept_lengths = [
        len(row.deduplicated.kept)
        for row in drop_repeated_chunks(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert kept_lengths[0] == len(passage) and kept_lengths[3] == len(texts[3])
    assert max(kept_lengths[1:3]) < len(passage) / 5


def test_empty_input(spark):
    assert drop_repeated_chunks(make_documents(spark, [])).collect() == []


def test_job_reports_every_document(spark, small_dir):
    report = repeated_chunks(spark, small_dir).collect()
    texts = {
        row.doc_id: row.text
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    }
    expected = brute_force(texts.items())
    kept_bytes = {row.doc_id: row.n_bytes - row.n_removed for row in report}
    assert kept_bytes == {
        key[0]: len(deduplicated) for key, (_, deduplicated) in expected.items()
    }
