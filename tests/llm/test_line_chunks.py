"""Test content-defined line chunking and compare deduplication with a pure-Python reference."""

import random
from collections import defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tallyfence.llm import line_chunks
from tallyfence.llm.line_chunks import find_candidate_chunks, remove_repeated_chunks
from tests.llm.support import DOCS, random_text, with_clashing_columns
from tests.support import assert_rows_equal, get_executed_plan


def random_lines(count, seed):
    return [random_text(8, f"{seed} {n}") for n in range(count)]


def reference_chunks(lines, get_doc_ids):
    """Return each chunk's [start, end) line range, given a lookup from line pair to doc IDs."""

    def rotate_left(value, shift):
        return (value << shift | value >> 64 - shift) % 2**64

    hashes = [0, *(xxh64_intdigest(line.encode(), 42) for line in lines)]
    scores = [
        rotate_left(prev, 2) ^ rotate_left(curr, 1) ^ 2**63
        for prev, curr in pairwise(hashes)
    ]
    boundaries = []
    for _, run in groupby(
        range(1, len(lines)), lambda i: get_doc_ids((lines[i - 1], lines[i]))
    ):
        first, *rest = run
        boundaries += [
            first,
            *(i for i in rest[:-1] if scores[i - 1] > scores[i] < scores[i + 1]),
        ]
    return [
        (boundary - 1, end) for boundary, end in pairwise([*boundaries, len(lines)])
    ]


def reference_dedup(rows, break_key=lambda pair: pair):
    doc_ids_by_key = defaultdict(list)
    seen = set()
    result = []
    for doc_id, text in sorted(rows):
        for pair in pairwise(text.split("\n")):
            doc_ids_by_key[break_key(pair)].append(doc_id)
    for doc_id, text in sorted(rows):
        lines, repeated, retained_lines = text.split("\n"), set(), []
        for start, end in reference_chunks(
            lines, lambda pair: doc_ids_by_key[break_key(pair)]
        ):
            if tuple(lines[start:end]) in seen:
                repeated.update(range(start, end))
            seen.add(tuple(lines[start:end]))
        for is_repeated, indices in groupby(range(len(lines)), repeated.__contains__):
            run = [lines[i] for i in indices]
            is_long = len("\n".join(run)) >= line_chunks.MIN_PASSAGE_CHARS
            if not (
                is_repeated and is_long and sum(bool(line.strip()) for line in run) > 1
            ):
                retained_lines += run
        result.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    return result


def make_corpus():
    rng = random.Random(1)
    passages = [random_lines(size, size) for size in (1, 2, 5, 12, 30)] + [
        [""] * 6,
        ["}", "", "{"],
    ]
    return [
        (
            n,
            "\n".join(
                sum(
                    rng.choices([*passages, random_lines(n % 7, f"own {n}")], k=n % 5),
                    [],
                )
            ),
        )
        for n in range(80)
    ]


def test_dedup_matches_reference(table, either_join):
    deduped_df = remove_repeated_chunks(
        table(make_corpus(), DOCS), count_column="removed"
    )
    assert_rows_equal(deduped_df, reference_dedup(make_corpus()))


def test_hash_collisions_do_not_remove_distinct_chunks(table, monkeypatch):
    monkeypatch.setattr(line_chunks, "_break_hash", lambda before, after: lit(0))
    deduped_df = remove_repeated_chunks(
        table(make_corpus(), DOCS), count_column="removed"
    )
    assert_rows_equal(
        deduped_df, reference_dedup(make_corpus(), break_key=lambda pair: 0)
    )


def test_removes_entire_duplicate_passage(table):
    rows, expected = [], []
    for size in range(2, 15):
        passage = random_lines(size, f"passage {size}")
        for n in range(10 * size, 10 * size + 5):
            before = random_lines((n + 1) % 4, f"before {n}")
            after = random_lines(n % 3, f"after {n}")
            rows.append((n, "\n".join(before + passage + after)))
            expected.append((n, "\n".join(before + after)) if n % 10 else rows[-1])
        rows.append((10 * size + 5, rows[-5][1]))
        expected.append((10 * size + 5, ""))
    assert_rows_equal(remove_repeated_chunks(table(rows, DOCS)), expected)


def test_removes_duplicate_list_but_preserves_headings_and_braces(table):
    list_lines = [str(n) for n in range(60)]
    heading = ["", random_text(12, "heading"), ""]

    def build_text(n, *shared):
        return "\n".join(
            sum(([random_text(8, f"{n} {part}"), *part] for part in shared), [])
        )

    rows = [(n, build_text(n, heading, ["}", "}"], list_lines)) for n in range(2)]
    without_list = rows[1][1].removesuffix("\n".join(["", *list_lines]))
    assert_rows_equal(
        remove_repeated_chunks(table(rows, DOCS)), [rows[0], (1, without_list)]
    )


@pytest.mark.parametrize("window_lines", [1, 2, 3])
def test_chunk_boundaries_are_shift_invariant(table, window_lines):
    passage = random_lines(60, "shared")
    rows = [
        (n, "\n".join(random_lines(n, n) + passage + random_lines(3, -n - 1)))
        for n in range(8)
    ]
    chunks_df = find_candidate_chunks(table(rows, DOCS), window_lines)
    assert "Python" not in get_executed_plan(chunks_df)
    boundary_line = col("first_line") + 1
    boundaries = (
        chunks_df.groupBy((boundary_line - col("doc_id")).alias("line"))
        .count()
        .collect()
    )
    interior_counts = [row["count"] for row in boundaries if 3 <= row.line <= 57]
    assert len(interior_counts) > 12 and set(interior_counts) == {len(rows)}


def test_preserves_rows_and_columns_for_edge_case_input(table):
    text = "\n".join(random_lines(9, 0)) + "\n"
    long_text = "\n".join(random_lines(20_000, 1))
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, long_text),
    ]
    docs_df = with_clashing_columns(table(rows, DOCS))
    deduped_df = remove_repeated_chunks(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [
            (1, text),
            (1, text),
            (2, ""),
            (None, ""),
            (3, None),
            (4, ""),
            (5, long_text),
            (6, ""),
        ],
    )


def test_empty_input_returns_no_rows(table):
    assert remove_repeated_chunks(table([], DOCS)).isEmpty()
