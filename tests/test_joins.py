"""Tests that broadcast and shuffle lookups agree and that hot keys are spread across tasks."""

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from tallyfence.operators.joins import join_group_summary, find_hot_keys, lookup
from tallyfence.storage import sizes
from tallyfence.storage.scratch import snapshot
from tallyfence.storage.settings import session_settings
from tests.support import assert_rows_equal, get_executed_plan, write_parquet_file

ROWS = [("a", 1), ("a", 2), ("", 3), (None, 4), ("b", 5)]
LABEL_ROWS = [("a", "first"), ("", "empty"), (None, "missing"), ("c", "unused")]
EXPECTED_MATCHES = [("a", 1, "first"), ("a", 2, "first"), ("", 3, "empty")]


@pytest.fixture
def sides(table):
    return table(ROWS, "key string, n int"), table(
        LABEL_ROWS, "key string, label string"
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame split evenly between key 7, null keys and unique keys."""
    bucket = col("id") % 3
    key = when(bucket == 0, 7).when(bucket == 1, col("id") + 100)
    return spark.range(90_000, numPartitions=32).select(key.alias("key"))


def test_lookup_does_not_match_null_keys(sides, either_join):
    assert_rows_equal(
        lookup(*sides, ["key"]), [*EXPECTED_MATCHES, (None, 4, None), ("b", 5, None)]
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [*EXPECTED_MATCHES, (None, 4, "missing"), ("b", 5, None)]),
        ("inner", [*EXPECTED_MATCHES, (None, 4, "missing")]),
        ("semi", ROWS[:4]),
        ("anti", ROWS[4:]),
    ],
)
def test_group_summary_join_is_null_safe(sides, either_join, how, expected):
    df, labels_df = sides
    assert_rows_equal(
        join_group_summary(df, snapshot(labels_df), ["key"], how), expected
    )


def test_hash_collisions_do_not_cause_false_matches(table):
    df = table([("x", None), (None, "x")], "a string, b string")
    assert df.select(xxhash64("a", "b")).distinct().count() == 1
    summary = snapshot(table([("x", None, 1)], "a string, b string, n int"))
    assert_rows_equal(
        join_group_summary(df, summary, ["a", "b"]), [("x", None, 1), (None, "x", None)]
    )


def test_int_and_bigint_join_keys_match(table):
    summary = snapshot(table([(1, "one")], "key bigint, label string"))
    assert_rows_equal(
        join_group_summary(table([(1,)], "key int"), summary, ["key"]), [(1, "one")]
    )


def test_lookup_requires_join_keys(sides):
    with pytest.raises(ValueError, match="key"):
        lookup(*sides, [])


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert {row.key for row in find_hot_keys(skewed, ["key"]).collect()} == {7, None}


def test_lookup_spreads_hot_keys_across_partitions(spark, skewed, without_broadcast):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(
            skewed, spark.range(1000).selectExpr("id AS key", "-id AS label"), ["key"]
        )
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), count("label")
        )
        _, row_counts, match_counts = zip(*partition_counts_df.collect())
    assert (sum(row_counts), sum(match_counts)) == (90_000, 30_300)
    assert max(row_counts) < 90_000 / 4


@pytest.mark.parametrize(("name_length", "fits"), [(10, True), (5000, False)])
def test_broadcast_threshold_uses_uncompressed_size(
    spark, tmp_path, monkeypatch, name_length, fits
):
    rows = [(n, "x" * name_length) for n in range(1000)]
    names_df = spark.read.parquet(
        write_parquet_file(tmp_path / "names", rows, "key bigint, name string")
    )
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 1_000_000)
    assert (tmp_path / "names").stat().st_size < 100_000
    plan = get_executed_plan(lookup(spark.range(10).toDF("key"), names_df, ["key"]))
    assert ("hashpartitioning" not in plan) == fits


def test_reused_shuffle_lookup_is_not_recomputed(sides, without_broadcast):
    joined_df = lookup(*sides, ["key"], "inner", reused=["n", "label"])
    assert "Join" not in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, [row[1:] for row in EXPECTED_MATCHES])
