"""Test tokenization and scheduling against reference implementations, and packing by round trip."""

import os
import random
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyfence.llm import tokens
from tallyfence.llm.packing import (
    TOKENIZER_FILE,
    Mixture,
    pack_documents,
    assemble_sequences,
)
from tallyfence.llm.round_robin import DeficitRoundRobin
from tests.llm.support import random_text, with_clashing_columns
from tests.support import assert_rows_equal

DOCS_WITH_SOURCE = "doc_id long, source string, text string"
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'aé1\xa0\u2003\x1c",
    "  ",
    "'s",
    "<|endoftext|>",
    "<| |>",
    "x" * 70,
    "語",
]


def read_tokenizer_definition(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    return tokens.build_encoder(
        read_tokenizer_definition(request.param)
    ), Tokenizer.from_str(read_tokenizer_definition(request.param))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
)
def test_token_ids_match_tokenizers_library(encoders, texts):
    encode, tokenizer = encoders
    ids, offsets = encode(pa.array(["sliced off", *texts])[1:])
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 5000)
    encode, tokenizer = encoders
    for text in (random_text(100, seed) for seed in range(10)):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(pa.array([text]))[0].tolist() == expected


def scheduled_queues(totals, weights, window):
    """Return each output token's queue index, splitting queues into separately scheduled runs."""
    runs = [
        (q, pos, min(7, n - pos))
        for q, n in enumerate(totals)
        for pos in range(0, n, 7)
    ]
    schedule = DeficitRoundRobin(totals, weights, window).turns(*np.array(runs).T)
    queue_by_position = {}
    for run, _, length, position in zip(*schedule):
        queue_by_position |= dict.fromkeys(
            range(position, position + length), runs[run][0]
        )
    assert schedule.length.sum() == sum(totals)
    return [queue_by_position[position] for position in range(sum(totals))]


def test_schedule_matches_deficit_round_robin_reference():
    totals = [1000, 250, 30]
    quanta = [Fraction(25, 2), Fraction(25, 8), Fraction(3, 8)]
    deficits, expected = [0, 0, 0], []
    while len(expected) < sum(totals):
        for queue, quantum in enumerate(quanta):
            n_tokens, deficits[queue] = divmod(deficits[queue] + quantum, 1)
            expected += [queue] * n_tokens
    assert (
        scheduled_queues(totals, [float(quantum) for quantum in quanta], 16) == expected
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.floats(1e-6, 10)), min_size=1, max_size=6
    )
)
def test_schedules_each_token_once_regardless_of_queue_exhaustion_order(queues):
    totals, weights = zip(*queues)
    assert Counter(scheduled_queues(totals, weights, 16)) == dict(enumerate(totals))


def test_sequences_match_target_mixture_until_sources_are_exhausted(table):
    rows = [(n, "aaaabc"[n % 6], random_text(n % 50, n)) for n in range(600)]
    segments_df = pack_documents(
        table(rows, DOCS_WITH_SOURCE),
        mixture=Mixture({"b": 0.5, "c": 0.2}),
        sequence_length=128,
    )
    mixtures = defaultdict(Counter)
    for segment in segments_df.collect():
        mixtures[segment.sequence_id][segment.source] += segment.length
    last_b_seq, last_c_seq = (
        max(n for n in mixtures if mixtures[n][source]) for source in "bc"
    )
    phases = [
        (0, last_b_seq - 1, [0.3, 0.5, 0.2]),
        (last_b_seq + 2, last_c_seq - 1, [0.6, 0, 0.4]),
    ]
    for start, end, weights in phases:
        counts = np.array(
            [[mixtures[n][source] for source in "abc"] for n in range(start, end)]
        )
        errors = counts - 128 * np.array(weights)
        assert len(counts) > 20
        assert np.abs(errors).max() < 3 and np.abs(errors.sum(axis=0)).max() < 3


def test_edge_case_documents_round_trip_through_packed_sequences(table):
    rng = random.Random(1)
    rows = [
        (n, rng.choice([None, "", "a", "a", "b", "c"]), random_text(n, n))
        for n in range(60)
    ]
    rows += [
        (60, "a", None),
        (None, "b", "x"),
        (61, "b", random_text(20_000, 0)),
        rows[5],
    ]
    docs_df = with_clashing_columns(table(rows, DOCS_WITH_SOURCE))
    mixture = Mixture(None, 2, max_queues=2)
    segments_df = pack_documents(docs_df, mixture=mixture, sequence_length=64)
    packed = {
        row.sequence_id: row for row in assemble_sequences(segments_df, 64).collect()
    }
    assert all(packed[n].n_tokens == 64 for n in range(len(packed) - 1))
    assert {len(row.ids) for row in packed.values()} == {4 * 64}

    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    actual = Counter()
    expected = Counter()
    for segment in (segments := segments_df.collect()):
        ids = np.frombuffer(
            packed[segment.sequence_id].ids, "<u4", segment.length, 4 * segment.offset
        )
        actual.update(
            (*segment[:3], *token) for token in enumerate(ids.tolist(), segment.start)
        )
    for doc_id, source, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, source, len(ids), *token) for token in enumerate(ids))
    assert actual == expected
    repacked_df = pack_documents(
        docs_df.repartition(3), mixture=mixture, sequence_length=64
    )
    assert_rows_equal(repacked_df, list(map(tuple, segments)))


def test_rejects_mixture_with_no_weight_left_for_unlisted_sources(table):
    with pytest.raises(ValueError, match="no room"):
        pack_documents(
            table([(1, "a", "x"), (2, "b", "y")], DOCS_WITH_SOURCE),
            mixture=Mixture({"a": 1.0}),
        )


def test_empty_input_returns_no_segments(table):
    assert pack_documents(table([], DOCS_WITH_SOURCE)).isEmpty()
