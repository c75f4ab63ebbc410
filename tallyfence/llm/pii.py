"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords.
Parsers run only at those positions, expanding each anchor to a full match, such as an address or
account number, and validating it. Documents are independent, so no shuffle is needed.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyfence.llm import pii_parsers as parsers

# Each entry is a PII kind, its parser, and the lowercase anchors that trigger the parser.
ANCHORS: tuple[tuple[str, parsers.Parser, Iterable[str]], ...] = (
    ("email", parsers.email, "@"),
    ("ip", parsers.ip, string.digits),
    ("card", parsers.card, string.digits),
    ("phone", parsers.phone, "+"),
    (
        "local_phone",
        parsers.local_phone,
        ("tel", "telephone", "phone", "mobile", "fax"),
    ),
    ("ipv6", parsers.ipv6, ":"),
    (
        "address",
        parsers.street,
        ("street", "avenue", "road", "lane", "boulevard", "drive"),
    ),
    ("login", parsers.login, ("://",)),
    ("account", parsers.iban, ("iban",)),
    ("account", parsers.account, ("account", "acct", "routing")),
    ("national_id", parsers.national_id, ("ssn", "social security")),
    (
        "secret",
        parsers.assigned_secret,
        ("password", "passwd", "secret", "token", "api_key"),
    ),
    ("secret", parsers.prefixed_key, ("akia", "ghp_", "xoxb-", "sk_live_")),
)
KINDS = tuple(dict.fromkeys(kind for kind, _, _ in ANCHORS))

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A PII match with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pii(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted in ``KINDS`` order and then by start.

    Spans of the same kind are leftmost, non-overlapping matches; different kinds may overlap. A
    match that fails validation is discarded entirely and its substrings are not retried.

    Null and empty texts have no spans, and long texts are never truncated. Duplicate rows each
    produce a result row, null ids are preserved, empty input returns an empty result, and other
    columns are ignored.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py() or "") for text in texts], _SPANS
            )

    return docs.select("doc_id", find_spans("text").alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's tag. A null text stays null.
    """

    @arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for texts in batches:
            redacted = [text and scanner.redact(text) for text in texts.to_pylist()]
            yield pa.array(redacted, texts.type)

    return docs.withColumn("text", redact_texts("text"))


class PiiScanner:
    """A PII scanner backed by an Aho-Corasick automaton of all anchors, built once per task."""

    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for kind, parser, anchors in ANCHORS:
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind, parser))
        self._automaton = ahocorasick.Automaton()
        for anchor, anchor_parsers in parsers_by_anchor.items():
            # An anchor matches only at the start of a number or a word, not in the middle of one.
            char_classes = [
                chars
                for chars in (string.digits, string.ascii_lowercase)
                if anchor[0] in chars
            ]
            self._automaton.add_word(
                anchor, (len(anchor), "".join(char_classes), anchor_parsers)
            )
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return all PII spans in the text."""
        lowered = text.encode("ascii", "replace").lower().decode()
        min_starts, matches = dict.fromkeys(KINDS, 0), []
        for last_idx, (length, char_class, anchor_parsers) in self._automaton.iter(
            lowered
        ):
            start = last_idx + 1 - length
            if start and lowered[start - 1] in char_class:
                continue
            for kind, parse in anchor_parsers:
                if start >= min_starts[kind] and (
                    result := parse(text, start, last_idx + 1, min_starts[kind])
                ):
                    min_starts[kind] = result.end
                    if result.valid:
                        matches.append(Span(kind, result.start, result.end))
        return sorted(matches, key=lambda span: (KINDS.index(span.kind), span.start))

    def redact(self, text: str) -> str:
        """Replace each PII span in the text with its tag."""
        parts, cursor = [], 0
        for kind, start, end in sorted(self.spans(text), key=lambda span: span.start):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])
