"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds candidate anchors: at-signs, digits, URL schemes and keywords.
A small parser for each PII type then expands the anchor into a span, which is validated.
No regex ever searches the full text.
"""

import re
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scullery.llm.frames import apply_text_udf
from scullery.llm.ragged import Ragged

Span = tuple[int, int]


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    ``expand`` receives the text, the anchor's start and end, and the end of this type's previous candidate,
    which is a lower bound for the span. A candidate that fails ``is_valid`` still consumes its characters.
    """

    name: str
    anchors: Iterable[str]
    expand: Callable[[str, int, int, int], Span | None]
    is_valid: Callable[[str], bool] = bool


def _make_infix_parser(
    prefix_chars: str, suffix_pattern: str
) -> Callable[[str, int, int, int], Span | None]:
    """Build a parser that matches one or more ``prefix_chars``, the anchor, and then ``suffix_pattern``."""
    allowed_chars = frozenset(prefix_chars)
    match_suffix = re.compile(suffix_pattern).match

    def expand(text: str, anchor: int, anchor_end: int, floor: int) -> Span | None:
        if not (suffix := match_suffix(text, anchor_end)):
            return None
        start = anchor
        while start > floor and text[start - 1] in allowed_chars:
            start -= 1
        return (start, suffix.end()) if start < anchor else None

    return expand


def _make_prefix_parser(pattern: str) -> Callable[[str, int, int, int], Span | None]:
    """Build a parser for values that start with their anchor."""
    match_pattern = re.compile(pattern).match
    return (
        lambda text, anchor, anchor_end, floor: (match := match_pattern(text, anchor))
        and match.span()
    )


def _make_keyword_parser(
    separator: str, value: str
) -> Callable[[str, int, int, int], Span | None]:
    """Build a parser for the value after a keyword and ``separator``. The keyword is not PII, so it is excluded."""
    match_pattern = re.compile(f"(?i:{separator})({value})").match

    def expand(text: str, anchor: int, anchor_end: int, floor: int) -> Span | None:
        inside_word = anchor > 0 and text[anchor - 1].isalpha()
        return (
            None
            if inside_word or not (match := match_pattern(text, anchor_end))
            else match.span(1)
        )

    return expand


_HOUSE_AND_STREET_PATTERN = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]? (?:(?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th)) ){1,4}\Z"
)
_MAX_ADDRESS_LENGTH = 80


def _parse_street_address(
    text: str, anchor: int, anchor_end: int, floor: int
) -> Span | None:
    if text[anchor_end : anchor_end + 1].isalnum():
        return None
    match = _HOUSE_AND_STREET_PATTERN.search(
        text, max(floor, anchor - _MAX_ADDRESS_LENGTH), anchor
    )
    return match and (match.start(), anchor_end)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip(value: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    if len(value) < 14 or not 14 <= len(digits := _extract_digits(value)) <= 19:
        return False
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _is_ssn(value: str) -> bool:
    area = value[:3]
    group = value[4:6]
    serial = value[7:]
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def _expand_case_variants(*words: str) -> set[str]:
    return {
        variant
        for word in words
        for variant in (word, word.capitalize(), word.title(), word.upper())
    }


_URL_SCHEMES = "http https ftp sftp ssh mysql postgres postgresql mongodb redis".split()
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_LABEL_PATTERN = r"[A-Za-z0-9-]++"
_NUMBER_SEPARATOR_PATTERN = r"(?: (?:number|no\.?|id))?(?: is)?[ :#=]{1,4}"

# PII types identified by their format alone.
PATTERN_PII_TYPES = (
    PiiType(
        "email",
        "@",
        _make_infix_parser(
            _EMAIL_LOCAL_PART_CHARS,
            rf"{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++",
        ),
    ),
    PiiType(
        "ip",
        [f".{digit}" for digit in string.digits],
        _make_infix_parser(string.digits, r"[0-9]*+(?:\.[0-9]++){2}"),
        _is_ip,
    ),
    PiiType(
        "card", string.digits, _make_prefix_parser(r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    PiiType(
        "phone",
        "+",
        _make_prefix_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
)

# PII types identified by a URL scheme or a nearby keyword.
KEYWORD_PII_TYPES = (
    PiiType(
        "masked_email",
        _expand_case_variants("[at]", "(at)", " [at] ", " (at) "),
        _make_infix_parser(
            _EMAIL_LOCAL_PART_CHARS,
            rf"{_DOMAIN_LABEL_PATTERN}(?:(?:\.| ?[\[(](?i:dot)[\])] ?){_DOMAIN_LABEL_PATTERN})++",
        ),
    ),
    PiiType(
        "login",
        _expand_case_variants(*(f"{scheme}://" for scheme in _URL_SCHEMES)),
        _make_keyword_parser("", r"[^\s/@:]++(?::[^\s/@]*+)?(?=@)"),
    ),
    PiiType(
        "local_phone",
        _expand_case_variants("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(
            rf"\.?{_NUMBER_SEPARATOR_PATTERN}", r"\(?[0-9][ ().0-9-]{5,22}[0-9]"
        ),
        lambda value: 7 <= len(_extract_digits(value)) <= 15,
    ),
    PiiType(
        "iban",
        _expand_case_variants("iban"),
        _make_keyword_parser(
            _NUMBER_SEPARATOR_PATTERN,
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ),
        _is_iban,
    ),
    PiiType(
        "ssn",
        _expand_case_variants("ssn", "social security"),
        _make_keyword_parser(
            _NUMBER_SEPARATOR_PATTERN, r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}\b"
        ),
        _is_ssn,
    ),
    PiiType(
        "account",
        _expand_case_variants("account", "acct", "passport", "routing"),
        _make_keyword_parser(
            _NUMBER_SEPARATOR_PATTERN, r"[A-Z0-9][A-Z0-9-]{4,32}[A-Z0-9]\b"
        ),
        lambda value: len(_extract_digits(value)) >= 6,
    ),
    PiiType(
        "secret",
        _expand_case_variants(
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "apikey",
            "api key",
            "access_key",
        ),
        _make_keyword_parser(r"""["']? ?[:=] ?["']?""", r"""[^\s"',;]{8,}+"""),
        lambda value: not value.rstrip(".").isalpha(),
    ),
    PiiType(
        "address",
        "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Place".split(),
        _parse_street_address,
    ),
)

PII_TYPES = (*PATTERN_PII_TYPES, *KEYWORD_PII_TYPES)


class PiiScanner:
    """Scans text for the given PII types."""

    def __init__(self, pii_types: Iterable[PiiType] = PII_TYPES):
        self._kinds = tuple(pii_types)
        self._anchors = ahocorasick.Automaton()
        for index, pii_type in enumerate(self._kinds):
            for anchor in pii_type.anchors:
                _, type_indices = self._anchors.get(anchor, (0, ()))
                self._anchors.add_word(anchor, (len(anchor), (*type_indices, index)))
        self._anchors.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return (type name, start, end) for each match, sorted by start and then by PII type order."""
        prev_ends, matches = [0] * len(self._kinds), []
        for last_pos, (anchor_length, type_indices) in self._anchors.iter(text):
            anchor = last_pos + 1 - anchor_length
            for index in type_indices:
                pii_type = self._kinds[index]
                if anchor >= prev_ends[index] and (
                    span := pii_type.expand(
                        text, anchor, last_pos + 1, prev_ends[index]
                    )
                ):
                    start, prev_ends[index] = span
                    if pii_type.is_valid(text[start : prev_ends[index]]):
                        matches.append((start, index, prev_ends[index]))
        return [
            (self._kinds[index].name, start, end)
            for start, index, end in sorted(matches)
        ]


def find_personal_data(
    docs: DataFrame,
    pii_types: Iterable[PiiType] = PII_TYPES,
    output_col: str = "personal_data",
) -> DataFrame:
    """Add ``output_col``, an array of PII matches: ``kind``, ``start`` and exclusive ``end`` in code points.

    Matches are sorted by start, then in ``pii_types`` order. Matches of the same type are leftmost and
    never overlap; those of different types may. Null or empty text has no matches. Each row is scanned
    independently, in full and without a shuffle, so duplicate rows get identical results and other
    columns have no effect. Empty input stays empty, and only a column named ``output_col`` is overwritten.
    """
    scanner = PiiScanner(pii_types)
    result_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    )

    def scan_texts(texts: Ragged) -> pa.Array:
        return pa.array(
            [
                scanner.scan(text.decode(errors="replace"))
                for text in texts.to_binary().to_pylist()
            ],
            result_type,
        )

    return docs.withColumn(
        output_col,
        apply_text_udf(scan_texts, "array<struct<kind: string, start: int, end: int>>"),
    )


def redact(text: Column | str, matches: Column | str) -> Column:
    """Replace each match with a type placeholder such as ``<EMAIL>``. Overlapping matches merge into the first."""

    def redact_text(original: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [original[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, original[cursor:]])

    def redact_batch(texts: pa.Array, batch_matches: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), batch_matches.to_pylist())
        return pa.array(
            [
                redact_text(original, spans) if spans else original
                for original, spans in rows
            ],
            pa.string(),
        )

    return F.arrow_udf(redact_batch, "string")(F.make_valid_utf8(text), matches)
