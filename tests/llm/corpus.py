"""Small synthetic text corpora for the tests."""

import random
from collections import Counter

import pyarrow as pa

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)

WORDS = (
    "the of and to in that with from this river garden window winter market letter bridge morning village teacher "
    "kitchen harbour evening station history picture mountain country journey library neighbour question weather "
    "walked opened carried noticed painted followed repaired borrowed answered gathered promised remembered "
    "quiet narrow bright ancient careful distant golden patient simple sudden wooden yellow early often slowly "
    "almost across behind between during under without seven twelve hundred people children music paper stone "
    "cloud bread horse engine forest island silver corner dinner school doctor summer father sister street table"
).split()

# Names that collide with the operators' internal columns (including case variants) or need quoting.
CLASHING_NAMES = (
    "site boilerplate key Key_ nth fingerprint group text_hash bytes origin start end pool tokens item seed position "
    "toxic score kept verdict trimmed_key overlaps_candidates overlaps_candidates_key deduplicated_spans "
    "deduplicated_spans_key statistics _salt a.b `c`"
).split()


def make_prose(seed: int, num_words: int = 120, words_per_line: int = 30) -> str:
    words = random.Random(seed).choices(WORDS, k=num_words)
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, num_words, words_per_line)
    )


def make_documents(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from strings (assigned ids from 0) or ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        dict(
            zip(
                SCHEMA.names,
                (
                    doc_id,
                    text,
                    "en",
                    (*rest, "site")[0],
                    None if text is None else len(text),
                ),
            )
        )
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long text, a duplicate id and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\r\x0b\x0c "),
        (903, make_prose(903, 60_000)),
        (None, make_prose(904)),
        (None, None, None),
        (905, make_prose(905), None),
        (906, make_prose(906)),
        (906, make_prose(907)),
        (908, make_prose(908)),
        (908, make_prose(908)),
        (2**40, "naïve İstanbul 漢字 🙂 x\x00y " * 3),
        (-1, "one"),
    ]


def with_clashing_columns(docs):
    extra_columns = [
        f"'mine' AS `{name.replace('`', '``')}`" for name in CLASHING_NAMES
    ]
    return docs.selectExpr("*", *extra_columns, "map('a', 1) AS notes")


def collect_checked_rows(result_df, output_column: str) -> list[tuple]:
    """Assert that the input columns are preserved, then return each row's id, text and output."""
    assert result_df.columns == [*SCHEMA.names, *CLASHING_NAMES, "notes", output_column]
    rows = result_df.collect()
    assert all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)
    return [(row.doc_id, row.text, row[output_column]) for row in rows]


def assert_every_row_once(actual: list[tuple], expected: list[tuple]) -> None:
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in expected)
