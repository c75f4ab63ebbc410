"""Tests for bitmap ID sets, using Python sets as the reference."""

import random
from collections import Counter

import pytest

from tallyfence.operators import id_sets
from tallyfence.storage import sizes
from tests.support import assert_rows_equal, get_executed_plan, write_parquet_file

BOUNDARY_IDS = [0, -1, 63, 64, -64, -65, 2**63 - 1, -(2**63)]


def generate_ids(seed):
    rng = random.Random(seed)
    return [rng.randrange(-300, 300) for _ in range(400)] + rng.choices(
        BOUNDARY_IDS, k=8
    )


@pytest.fixture
def ids(table):
    return lambda values: table([(value,) for value in values], "id bigint")


@pytest.mark.parametrize(
    "values", [[], [None, None, 0], BOUNDARY_IDS * 3, generate_ids(1)]
)
def test_counts_duplicate_rows(ids, values):
    assert id_sets.count_duplicate_rows(ids(values), "id") == len(values) - len(
        set(values)
    )


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_filter_preserves_only_left_side_duplicates(ids, either_join, how):
    left_ids = generate_ids(2)
    right_ids = generate_ids(3)
    expected = [
        (value,) for value in left_ids if (value in right_ids) == (how == "semi")
    ]
    assert_rows_equal(
        id_sets.filter_by_ids(ids(left_ids), ids(right_ids), "id", how), expected
    )


def test_id_range_filter_is_pushed_down_to_scan(
    spark, ids, tmp_path, without_broadcast
):
    source_df = spark.read.parquet(
        write_parquet_file(tmp_path / "ids", [(5,), (700,)], "id bigint")
    )
    filtered_df = id_sets.filter_by_ids(source_df, ids([700, 800]), "id")
    assert "GreaterThanOrEqual(id,640)" in get_executed_plan(filtered_df)
    assert_rows_equal(filtered_df, [(700,)])


def test_large_id_set_prefilters_rows_before_shuffle(
    spark, monkeypatch, without_broadcast
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 10_000)
    lookup_df = spark.range(-50_000, 50_000, 97).selectExpr("int(id) AS id")
    filtered_df = id_sets.filter_by_ids(spark.range(-50_000, 50_000), lookup_df, "id")
    assert "pmod" in get_executed_plan(filtered_df)
    assert_rows_equal(filtered_df, [(value,) for value in range(-50_000, 50_000, 97)])


def test_excludes_known_ids(ids):
    candidate_ids = set(generate_ids(4) + BOUNDARY_IDS)
    known_ids = generate_ids(5)
    new_ids_df = id_sets.exclude_known_ids(
        ids(candidate_ids), id_sets.build_id_bitmap(ids(known_ids), "id"), "id"
    )
    assert_rows_equal(
        new_ids_df, [(value,) for value in candidate_ids - set(known_ids)]
    )


@pytest.mark.parametrize(
    "values", [generate_ids(6), [5] * 3 + [6], [5] * 4 + BOUNDARY_IDS * 2, [None] * 2]
)
def test_duplicate_candidates_have_no_false_negatives(ids, values):
    candidate_counts = Counter(
        row.id for row in id_sets.find_duplicate_candidates(ids(values), "id").collect()
    )
    assert all(
        candidate_counts[value] == count
        for value, count in Counter(values).items()
        if count > 1
    )


def test_finds_duplicate_pairs_without_false_positives(ids):
    candidates_df = id_sets.find_duplicate_candidates(
        ids([*range(1000), 17, 500]), "id"
    )
    assert_rows_equal(candidates_df, [(17,), (17,), (500,), (500,)])
