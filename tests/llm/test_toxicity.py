"""Tests for lexicon matching, and for learned lexicons on held-out rows. All insults are synthetic."""

import math
import random

import pytest

from tallyfence.llm.lexicon import Lexicon, Matcher, normalize_text
from tallyfence.llm.lexicon_training import learn_lexicon
from tallyfence.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.support import DOCS, random_text, with_clashing_columns, words
from tests.support import assert_rows_equal

LABEL_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {"idiot": 6.0, "trash": 5.0, "get lost": 5.0, "scum*": 6.0},
    ("trash can", "scumbl*"),
)


def find_matched_terms(text):
    return [hit.term for hit in Matcher(LEXICON).hits(normalize_text(text))]


@pytest.mark.parametrize(
    "spelling",
    [
        "IDIOT!",
        "1d10t",
        "іdіоt",
        "ΙDΙΟΤ",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "𝐢𝐝𝐢𝐨𝐭",
        "«idiot»",
    ],
)
def test_normalizes_obfuscated_spellings(spelling):
    assert find_matched_terms(f"you {spelling}") == ["idiot"]


def test_normalization_preserves_numbers_and_accents():
    assert normalize_text("Room 455,\tcafé  $5") == " room 455 café 5 "


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("idiotic, antiidiot", []),
        ("idiot idiot", ["idiot", "idiot"]),
        ("Get\n  lost, $cumbag", ["get lost", "scum*"]),
        ("a tr@sh can, scumbled", []),
        ("trash trash can trash cannot", ["trash", "trash"]),
    ],
)
def test_matches_words_stems_and_phrases_but_skips_exceptions(text, terms):
    assert find_matched_terms(text) == terms


def test_weights_are_normalized_by_length():
    score = Matcher(LEXICON).score
    assert score("idiot trash " + random_text(98, 0)) == pytest.approx(
        1 / (1 + math.exp(4 - 11 / 2))
    )
    assert (
        score("idiot") > 0.5 > score(random_text(50_000, 0) + " idiot") > score("") > 0
    )


def test_scores_and_filters_edge_case_rows(table):
    rows = [
        (1, None),
        (2, ""),
        (None, "idiot"),
        (3, "fine"),
        (3, "fine"),
        (3, "trash " * 50_000),
    ]
    docs_df = with_clashing_columns(table(rows, DOCS))
    predictions = [
        (row.doc_id, row.score >= 0.5)
        for row in score_toxicity(docs_df, LEXICON).collect()
    ]
    assert_rows_equal(
        predictions,
        [(1, False), (2, False), (None, True), (3, False), (3, False), (3, True)],
    )
    filtered_df = drop_toxic(docs_df, LEXICON)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), [*rows[:2], *rows[3:5]])
    assert score_toxicity(table([], DOCS), LEXICON).isEmpty()


def test_learned_lexicon_generalizes_to_held_out_documents(table):
    rng = random.Random(1)
    rows, is_toxic = [], {}
    for doc_id in range(900):
        tokens = words(rng.randint(20, 300), doc_id)
        is_toxic[doc_id] = doc_id % 7 == 0
        insults = [
            "gronk",
            "blarg",
            *(f"snivel{suffix}" for suffix in words(2, -doc_id)),
        ]
        injected_terms = (
            rng.choices(insults, k=2 + len(tokens) // 60) if is_toxic[doc_id] else []
        )
        for phrase in injected_terms + ["gronk festival"] * (doc_id % 35 == 1) * 5:
            tokens.insert(rng.randrange(len(tokens)), phrase)
        rows.append((doc_id, " ".join(tokens)))
    labels = [(doc_id, int(is_toxic[doc_id])) for doc_id in range(600)] + [
        (1, None),
        (5000, 1),
    ]

    lexicon = learn_lexicon(
        table([*rows, (None, None)], DOCS), table(labels * 2, LABEL_SCHEMA), 450
    )
    score = Matcher(lexicon).score
    assert "gronk festival" in lexicon.exceptions
    assert (
        sum((score(text) >= 0.5) != is_toxic[doc_id] for doc_id, text in rows[600:])
        <= 1
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 1)]])
def test_insufficient_labels_yield_empty_lexicon(table, labels):
    lexicon = learn_lexicon(
        table([(1, "some text"), (2, None)], DOCS), table(labels, LABEL_SCHEMA)
    )
    assert not lexicon.weights and Matcher(lexicon).score("some text") < 0.5
