"""Test the named corpus queries on the sample tables."""

import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyfence.llm import queries
from tests.llm.support import reference_connected_components
from tests.llm.test_decontamination import split_words
from tests.llm.test_line_chunks import reference_dedup
from tests.llm.test_packing import read_tokenizer_definition
from tests.llm.test_simhash import hamming_distance, reference_fingerprint
from tests.support import assert_rows_equal, connect_duckdb


@pytest.fixture(scope="module")
def fetch(sample_dir):
    with connect_duckdb(sample_dir) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(fetch):
    return dict(fetch("SELECT doc_id, coalesce(text, '') FROM documents"))


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def test_simhash_near_dedup_matches_reference(spark, sample_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    components = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, sample_dir), expected)


def test_url_verdicts_match_reference_sql(spark, sample_dir, fetch):
    assert_rows_equal(
        queries.url_verdicts(spark, sample_dir), fetch(queries.URL_VERDICTS_SQL)
    )


def test_line_dedup_matches_reference(spark, sample_dir, texts):
    assert_rows_equal(
        queries.line_dedup(spark, sample_dir).fillna(""), reference_dedup(texts.items())
    )


def test_shards_contain_all_documents(spark, sample_dir, texts):
    sizes_df = queries.hash_shards(spark, sample_dir).select("doc_id", "n_bytes")
    assert_rows_equal(
        sizes_df, [(doc_id, len(text.encode()) + 1) for doc_id, text in texts.items()]
    )


def test_toxicity_accuracy_on_held_out_labels(spark, sample_dir, fetch):
    labels = dict(fetch("SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    holdout = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in holdout) >= 0.96 * len(
        holdout
    )


def test_contamination_matches_reference(spark, sample_dir, fetch, texts):
    ngram_index, expected = defaultdict(set), []
    for item_id, text in fetch("SELECT item_id, text FROM benchmark"):
        item = split_words(text)
        for start in range(max(len(item) - 9, bool(item))):
            ngram_index[tuple(item[start : start + 10])].add(str(item_id))
    sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        doc = split_words(text)
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for start in range(len(doc) - size + 1):
                if matched_ids := ngram_index.get(tuple(doc[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        expected.append(
            (
                doc_id,
                len(doc),
                len(hit_positions),
                len(item_ids),
                digest(sorted(item_ids)),
                bool(hit_positions),
            )
        )
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_rows_equal(result_df.drop("longest_match", "longest_start"), expected)


def test_packs_all_tokens_contiguously(spark, sample_dir, texts):
    encodings = Tokenizer.from_str(read_tokenizer_definition()).encode_batch(
        [*texts.values()], False, False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    segments = queries.mixture_packing(spark, sample_dir).collect()
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, 2048)
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start :][: segment.length]
        )
        position += segment.length
    assert position == sum(map(len, ids.values()))
