"""Tests for PII detection. All addresses, numbers and credentials are synthetic or published example values."""

import random
import re
from hashlib import sha256

import pytest

from scullery.llm.personal_data import PiiScanner, find_personal_data, redact
from scullery.llm.queries import personal_data_spans, read_table
from tests.llm.corpus import (
    assert_every_row_once,
    collect_checked_rows,
    make_documents,
    edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def passes_luhn(digits):
    return (
        sum(
            int(char)
            for pos, digit in enumerate(digits[::-1])
            for char in str(int(digit) << pos % 2)
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def reference_pii_matches(text):
    matches = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(matches, key=lambda match: match[1])


def test_anchor_expansion_matches_regex_search():
    rng = random.Random(4)
    scanner = PiiScanner()
    seen_kinds = set()
    fragments = [
        *"@.+- ()a_é٣\n",
        *"0123456789..",
        "255.",
        "256",
        "0000",
        "4111 1111 ",
        "+1 (555) ",
        "x@y.z",
        "1.2.3.4",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(40)))
        expected = reference_pii_matches(text)
        assert [
            match for match in scanner.scan(text) if match[0] in PATTERNS
        ] == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    ("text", "finds"),
    [
        (
            "write to jo.doe [at] example (dot) org now",
            {"masked_email": "jo.doe [at] example (dot) org"},
        ),
        ("see ftp://guest:made-up@host/file", {"login": "guest:made-up"}),
        ("Tel. (212) 555-0100.", {"local_phone": "(212) 555-0100"}),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32, thanks",
            {"iban": "GB82 WEST 1234 5698 7654 32"},
        ),
        ("Social Security number is 078-05-1120", {"ssn": "078-05-1120"}),
        ("account no. 00-123456-X", {"account": "00-123456-X"}),
        ('db_password = "not-a-real-one-1"', {"secret": "not-a-real-one-1"}),
        ("lives at 12B West 4th Street, upstairs", {"address": "12B West 4th Street"}),
        ("IBAN GB83 WEST 1234 5698 7654 32, SSN 000-12-3456, hotel 555 0100 22", {}),
        (
            "https://example.org/a, an account of 1984, token: something, 3 Big Streets",
            {},
        ),
    ],
)
def test_context_rules_match_only_valid_values(text, finds):
    assert {
        kind: text[start:end] for kind, start, end in PiiScanner().scan(text)
    } == finds


def test_long_runs_of_anchors_take_linear_time():
    for text in (
        "a" * 10**6 + "@",
        "@" * 10**5,
        "1" * 10**5 + ".1.1.1",
        "+1" + " " * 10**6,
        "1." * 10**5 + "+" * 10**5,
    ):
        assert all(kind == "ip" for kind, _, _ in PiiScanner().scan(text))


def test_edge_cases_and_code_point_offsets(spark):
    rows = [
        (1, "🙂é a@b.co"),
        (2, make_prose(2, 60_000) + " 10.0.0.1"),
        *edge_case_rows(),
    ]
    actual = collect_checked_rows(
        find_personal_data(with_clashing_columns(make_documents(spark, rows))),
        "personal_data",
    )
    assert_every_row_once(actual, rows)
    assert all(matches == reference_pii_matches(text) for _, text, matches in actual)
    assert find_personal_data(make_documents(spark, [])).collect() == []


def test_redacts_overlapping_matches(spark):
    docs = find_personal_data(
        make_documents(spark, ["é me@10.0.0.1 or +1 212 555 0100!", "nothing", None])
    ).orderBy("doc_id")
    redacted = [
        row[0] for row in docs.select(redact("text", "personal_data")).collect()
    ]
    assert redacted == ["é <EMAIL> or <PHONE>!", "nothing", None]


def test_job_matches_regex_search(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    report = personal_data_spans(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        matches = reference_pii_matches(texts[row.doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert row[1:5] == tuple(
            sum(match[0] == kind for match in matches) for kind in PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span.partition(":")[0] in PATTERNS
        ] == expected_spans
