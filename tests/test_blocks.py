"""Tests that joining block-packed customers matches a regular join without shuffling transactions."""

import random

import pytest

from tallyfence.operators import blocks
from tallyfence.operators.transactions import enrich
from tallyfence.schemas import CUSTOMERS, TRANSACTIONS
from tallyfence.storage import sizes
from tallyfence.storage.settings import session_settings
from tests.support import (
    FEB,
    JAN,
    assert_rows_equal,
    make_customer,
    get_executed_plan,
    collect_rows,
    make_transaction,
)

BOUNDARY_IDS = [2**63 - 1, 2**63 - 2, -(2**63), 10**12]


def generate_customers():
    rng = random.Random(1)
    return [
        make_customer(
            customer_id,
            rng.choice(["North", "Île Verte", "", None]),
            rng.choice([f"Zoë {customer_id}", f"Al {customer_id}", "", None]),
            rng.choice([JAN, FEB, None]),
        )
        for customer_id in [
            *rng.sample(range(-200, 200), 300),
            *BOUNDARY_IDS,
            None,
            None,
        ]
    ]


@pytest.mark.parametrize(
    ("listed", "is_packed"),
    [
        (generate_customers(), True),
        (
            [
                *generate_customers(),
                make_customer(250),
                make_customer(250, "South", "Bo"),
            ],
            False,
        ),
        ([make_customer(n * 100) for n in range(300)], False),
    ],
    ids=["awkward values", "repeated id", "scattered ids"],
)
def test_enrich_when_customers_exceed_broadcast_limit(
    spark, table, monkeypatch, listed, is_packed
):
    join_keys = [*range(-300, 300), *BOUNDARY_IDS, None]
    transactions_df = table(
        [make_transaction(n, customer=key) for n, key in enumerate(join_keys)] * 2,
        TRANSACTIONS,
    )
    customers_df = table(listed, CUSTOMERS)
    expected_df = enrich(transactions_df, customers_df)
    monkeypatch.setattr(
        sizes, "MAX_BROADCAST_BYTES", sizes.measure_memory_bytes(customers_df) // 2
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        enriched_df = enrich(transactions_df, customers_df)
        assert ("hashpartitioning" not in get_executed_plan(enriched_df)) == is_packed
        assert enriched_df.dtypes == expected_df.dtypes
        assert_rows_equal(enriched_df, collect_rows(expected_df))


def test_block_packing_uses_uncompressed_size(table, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 10_000)
    names_df = table([(n, "x" * 1000) for n in range(20)], "key bigint, name string")
    assert blocks.pack_into_blocks(names_df, "key") is None
    assert blocks.pack_into_blocks(names_df.filter("key < 5"), "key").num_bytes > 5000
