"""Tests that label lookups match a plain join on both the packed and fallback paths."""

import random

import pytest
from pyspark.sql.functions import col

from tallyfence.operators import labels
from tallyfence.storage import sizes
from tallyfence.storage.settings import session_settings
from tests.awkward_tables import TEXTS
from tests.support import assert_rows_equal, get_executed_plan, collect_rows

BOUNDARY_IDS = [2**63 - 1, -(2**63), 10**12]


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        yield


def generate_label_rows(label_values):
    rng = random.Random(1)
    ids = [*rng.sample(range(-200, 200), 300), *BOUNDARY_IDS, None, None]
    return [(key, rng.choice(label_values)) for key in ids]


@pytest.mark.parametrize(
    ("listed", "is_packed"),
    [
        (generate_label_rows(TEXTS), True),
        (generate_label_rows(["only"]), True),
        (generate_label_rows("abcd"), True),
        (generate_label_rows([str(n) for n in range(100)]), False),
        ([*generate_label_rows(TEXTS), (500, None), (500, "again")], False),
        ([], False),
    ],
    ids=[
        "awkward labels",
        "one label",
        "four labels",
        "many labels",
        "repeated id",
        "empty",
    ],
)
def test_label_lookup_matches_left_join(table, monkeypatch, listed, is_packed):
    monkeypatch.setattr(labels, "MAX_PACKED_LABELS", 31)
    ids_df = table(
        [(key,) for key in [*range(-300, 600), 7, None, *BOUNDARY_IDS]], "id bigint"
    )
    labels_df = table(listed, "id bigint, label string")
    result_df = labels.lookup_label(ids_df, labels_df, "id", "label")
    assert ("_digit_0" in get_executed_plan(result_df)) == is_packed
    assert_rows_equal(result_df, collect_rows(ids_df.join(labels_df, "id", "left")))


@pytest.mark.parametrize(("step", "is_shuffled"), [(1, False), (1000, True)])
def test_packing_enables_broadcast_only_for_dense_ids(
    spark, monkeypatch, step, is_shuffled
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 200_000)
    ids_df = spark.range(0, 100_000 * step, step)
    labels_df = ids_df.withColumn("label", (col("id") % 23).cast("string"))
    result_df = labels.lookup_label(ids_df, labels_df, "id", "label")
    assert ("hashpartitioning" in get_executed_plan(result_df)) == is_shuffled
    assert result_df.filter("label = id % 23").count() == 100_000
