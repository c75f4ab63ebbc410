"""A weighted lexicon of abusive terms, with text normalization, matching and toxicity scoring."""

import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import regex

# Lower-case Cyrillic and Greek letters that look like Latin ones in either case.
_HOMOGLYPHS = dict(
    zip("авеёкмнорстухіјѕԁαβεικνορτυχı", "abeekmhopctyxijsdabeikvoptuxi")
)
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = bytes.maketrans(b"01345789@$", b"oieastbgas")

_UNCOMMON_CHARACTER = re.compile("[^\x00-\x7f\xe0-\xf6\xf8-\xff]")
_LEETSPEAK_RUN = re.compile(rb"[0-9@$][0-9@$]*")
_WORD_CHARACTER = regex.compile(r"[\p{L}\p{M}\p{N}]")
_INVISIBLE = regex.compile(r"[\p{Cf}\u0300-\u036f]")
_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted abusive terms, and benign exception phrases within which matches are ignored.

    A term or exception is one or more whole words. A trailing ``*`` makes the last word a prefix
    match. A text's score is ``sigmoid(bias + total_weight * length_factor)``, where
    ``total_weight`` sums the weights of all its matches. See :meth:`length_factor`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0
    half_weight_words: int = 100

    def length_factor(self, n_words: int) -> float:
        """Return the length normalization factor, which is 0.5 at ``half_weight_words``."""
        return self.half_weight_words / (self.half_weight_words + n_words)


class TermMatch(NamedTuple):
    """A matched term and its span in the normalized text, excluding surrounding spaces."""

    term: str
    start: int
    end: int


def normalize_text(text: str) -> str:
    """Return the normalized words of ``text``, with a single space before and after each.

    Applies NFKC and case folding, strips invisible characters, replaces homoglyphs and decodes
    leetspeak adjacent to a letter. Accented letters are preserved because they distinguish words.
    """
    normalized = unicodedata.normalize("NFKC", text).casefold()
    if uncommon_chars := set(_UNCOMMON_CHARACTER.findall(normalized)):
        normalized = normalized.translate(
            {ord(char): _normalize_character(char) for char in uncommon_chars}
        )
    normalized_bytes = _LEETSPEAK_RUN.sub(_decode_leetspeak, normalized.encode())
    return b" ".join(
        [b"", *normalized_bytes.translate(_NON_ALNUM_TO_SPACE).split(), b""]
    ).decode()


def count_words(normalized: str) -> int:
    """Count the words in a normalized text."""
    return normalized.count(" ") - 1


class Matcher:
    """An Aho-Corasick matcher for a lexicon's terms and exceptions, built once per task."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        terms = [
            (term, term) for term in sorted(lexicon.weights, key=lexicon.weights.get)
        ]
        for phrase, term in [
            *terms,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := normalize_text(phrase).strip():
                suffix = "" if phrase.endswith("*") else " "
                self._automaton.add_word(
                    f" {words}{suffix}", (term, len(words), len(suffix))
                )
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> list[TermMatch]:
        """Return the term matches that are not contained in an exception match."""
        if not self._automaton:
            return []
        hits, exception_spans = [], []
        for last_index, (term, length, suffix_length) in self._automaton.iter(
            normalized
        ):
            end = last_index + 1 - suffix_length
            if term is None:
                exception_spans.append((end - length, end))
            else:
                hits.append(TermMatch(term, end - length, end))
        if not exception_spans:
            return hits
        starts, ends = zip(*sorted(exception_spans))
        max_ends = [0, *accumulate(ends, max)]
        return [
            hit for hit in hits if max_ends[bisect_right(starts, hit.start)] < hit.end
        ]

    def score(self, text: str) -> float:
        """Return the probability that ``text`` is toxic, from 0 to 1."""
        normalized = normalize_text(text)
        lexicon = self._lexicon
        total_weight = sum(lexicon.weights[hit.term] for hit in self.hits(normalized))
        logit = lexicon.bias + total_weight * lexicon.length_factor(
            count_words(normalized)
        )
        return (1 + math.tanh(logit / 2)) / 2


def _normalize_character(char: str) -> str:
    if _INVISIBLE.match(char):
        return ""
    return _HOMOGLYPHS.get(char, char) if _WORD_CHARACTER.match(char) else " "


def _decode_leetspeak(found: re.Match) -> bytes:
    text, (start, end) = found.string, found.span()
    in_word = text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()
    return found[0].translate(_LEETSPEAK_TABLE) if in_word else found[0]
