"""Test extendible hashing against a reference implementation that splits buckets recursively."""

import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from xxhash import xxh64_intdigest

from tallyfence.llm import shards
from tests.llm.support import DOCS, with_clashing_columns
from tests.support import assert_rows_equal


def reference_shards(rows, max_bytes, prefix=""):
    def hash_to_bits(doc_id):
        return f"{xxh64_intdigest(doc_id.to_bytes(8, 'little'), 42):064b}"

    bucket = [
        (doc_id, text)
        for doc_id, text in rows
        if hash_to_bits(doc_id).startswith(prefix)
    ]
    if sum(len(text.encode()) + 1 for _, text in bucket) <= max_bytes:
        return [(*row, f"h{prefix}") for row in bucket]
    return reference_shards(bucket, max_bytes, prefix + "0") + reference_shards(
        bucket, max_bytes, prefix + "1"
    )


def make_corpus(size):
    rng = random.Random(1)
    return [(n, "é" * rng.choice([0, 10, 10, 10, 40, 900])) for n in range(size)]


def test_only_oversized_buckets_split(spark, table, tmp_path):
    expected = reference_shards(make_corpus(200), 3000)
    assert_rows_equal(
        shards.write_shards(table(make_corpus(200), DOCS), str(tmp_path), 3000),
        expected,
    )
    shard_names = {row[2] for row in expected}
    assert len(set(map(len, shard_names))) > 3
    assert len(list(tmp_path.glob("data/shard=*/*.parquet"))) == len(shard_names)
    directory = spark.read.parquet(str(tmp_path / shards.DIRECTORY_FOLDER)).collect()
    assert sum(0.5**bucket.depth for bucket in directory) == 1
    assert {bucket.shard for bucket in directory if bucket.n_bytes} == shard_names


def test_corpus_growth_only_splits_existing_buckets(table):
    before, after = (
        shards.build_directory(table(make_corpus(n), DOCS), 10_000) for n in (100, 160)
    )
    prefixes = tuple(bucket.name for bucket in before.buckets)
    assert len(after.buckets) > len(before.buckets)
    assert all(bucket.name.startswith(prefixes) for bucket in after.buckets)


def test_unsplittable_buckets_use_overflow_pages(table, tmp_path):
    rows = [(7, "copy" * 10)] * 100 + [
        (None, None),
        (None, ""),
        (8, "long" * 50_000),
        (9, "x"),
    ]
    docs_df = with_clashing_columns(table(rows, DOCS)).selectExpr("*", "5 AS shard")
    sharded_df = shards.write_shards(docs_df, str(tmp_path), 1000)
    assert sharded_df.columns == docs_df.columns
    sizes, row_counts = Counter(), Counter()
    for row in (actual := sharded_df.collect()):
        sizes[row.shard] += len(row.text or "") + 1
        row_counts[row.shard] += 1
    assert_rows_equal([row[:2] for row in actual], rows)
    assert all(size <= 1000 or row_counts[shard] == 1 for shard, size in sizes.items())
    assert len(sizes) < 10


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    table, tmp_path
):
    assert shards.write_shards(table([], DOCS), str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        shards.write_shards(table([], DOCS), str(tmp_path))


def test_raises_when_directory_exceeds_max_slots(table, monkeypatch):
    monkeypatch.setattr(shards, "MAX_DIRECTORY_SLOTS", 100)
    with pytest.raises(ValueError, match="too small"):
        shards.build_directory(table(make_corpus(200), DOCS), 10)
