"""Test suffix array search against a brute-force sliding-window reference implementation."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfence.llm.decontamination import (
    find_contamination,
    decontaminate,
    longest_matches,
)
from tallyfence.llm.suffix_array import SuffixArray
from tests.llm.support import DOCS, random_text, with_clashing_columns
from tests.support import assert_rows_equal

ITEMS = "item_id long, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_matching_spans(doc, item):
    """Yield (doc_start, item_start, match length in words) for every pair of start positions."""
    for doc_start in range(len(doc)):
        for item_start in range(len(item)):
            word_matches = [a == b for a, b in zip(doc[doc_start:], item[item_start:])]
            yield doc_start, item_start, [*word_matches, False].index(False)


def reference_overlap(text, items, window):
    doc = split_words(text)
    hit_positions = set()
    item_ids = set()
    matches = []
    for item_id, item in ((item_id, split_words(text)) for item_id, text in items):
        for start, _, length in find_matching_spans(doc, item):
            if length >= min(window, len(item)):
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
                matches.append((length, start))
    longest = min(matches, key=lambda match: (-match[0], match[1]), default=(0, None))
    return (
        len(doc),
        sorted(hit_positions),
        len(hit_positions),
        sorted(item_ids),
        *longest,
    )


def random_rows(count, max_words, seed):
    rng = random.Random(seed)
    fragments = ["a ", "A,", "b\n", "É_", "7 - ", *([f"only{seed} "] * (seed % 2))]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(max_words)))
        for _ in range(count)
    ]
    return list(enumerate([*texts, "a " * max_words, None, "", "?!"]))


@given(st.lists(st.integers(0, 3), max_size=80))
def test_suffixes_are_sorted_up_to_sentinel(word_ids):
    word_ids = [*word_ids, 0]
    order = SuffixArray(np.array(word_ids), len(word_ids)).order
    suffixes = {
        pos: word_ids[pos : word_ids.index(0, pos)]
        for pos, n in enumerate(word_ids)
        if n
    }
    assert sorted(order) == list(suffixes)
    assert [suffixes[pos] for pos in order] == sorted(suffixes.values())


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "block_bytes": 600}])
def test_overlap_matches_sliding_window_reference(table, sizes):
    docs, items = random_rows(120, 40, 1) * 2, random_rows(20, 14, 2)
    items = [
        (item_id // 2, text)
        for item_id, text in items
        if len(split_words(text)) not in (1, 2)
    ]
    result_df = find_contamination(
        with_clashing_columns(table(docs, DOCS)), table(items, ITEMS), 5, **sizes
    )
    actual = []
    for row in result_df.collect():
        hit_positions = [pos for span in row.spans for pos in range(*span)]
        longest = row.longest, row.longest_start
        actual.append(
            (row.doc_id, row.n_words, hit_positions, row.n_hit, row.item_ids, *longest)
        )
    assert_rows_equal(
        actual, [(doc_id, *reference_overlap(text, items, 5)) for doc_id, text in docs]
    )


def test_finds_longest_match_per_suffix_across_shards(table):
    docs = random_rows(60, 30, 3)
    items = random_rows(10, 14, 4)
    expected = {}
    for doc_id, text in docs:
        for item_id, item in items:
            for doc_start, item_start, length in find_matching_spans(
                split_words(text), split_words(item)
            ):
                if length > expected.get((item_id, item_start), (2,))[0]:
                    expected[item_id, item_start] = (length, doc_id, doc_start)
    result_df = longest_matches(
        table(docs[::-1], DOCS), table(items, ITEMS), 3, shard_bytes=300
    )
    assert_rows_equal(
        result_df, [(*suffix, *match) for suffix, match in expected.items()]
    )


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_removes_only_contaminated_documents(table, block_bytes):
    item = random_text(30, "item")
    nine_gram, ten_gram = (" ".join(item.split()[5 : 5 + size]) for size in (9, 10))
    clean = [(1, nine_gram), (2, None), (None, ""), (3, random_text(50, 3))]
    contaminated = [
        (3, ten_gram.replace(" ", ",\n")),
        (None, item),
        (4, f"{random_text(100_000, 4)} {ten_gram}"),
    ]
    docs_df = with_clashing_columns(table(clean + contaminated, DOCS))
    result_df = decontaminate(
        docs_df, table([(None, item), (1, random_text(30, 1))], ITEMS), 10, block_bytes
    )
    assert result_df.columns == docs_df.columns
    assert_rows_equal(result_df.select("doc_id", "text"), clean)


def test_handles_empty_corpus_or_benchmark(table):
    assert find_contamination(table([], DOCS), table([(1, "a")], ITEMS)).isEmpty()
    unmatched_df = find_contamination(table([(1, "a b")], DOCS), table([], ITEMS))
    assert_rows_equal(unmatched_df.select("doc_id", "n_words", "n_hit"), [(1, 2, 0)])
