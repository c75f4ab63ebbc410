"""Tests that synthetic tables have the documented distributions and reproduce on any cluster."""

import math
from collections import Counter
from statistics import correlation, fmean

import pytest

from tallyfence.schemas import CUSTOMERS, MAIN_REGIONS, PAYMENT_METHODS, TRANSACTIONS
from tallyfence.sources import synthetic
from tests.support import collect_rows

NUM_ROWS = 40_000
SQRT_NUM_ROWS = math.sqrt(NUM_ROWS)


def assert_proportions(values, expected):
    proportions = {value: count / NUM_ROWS for value, count in Counter(values).items()}
    assert proportions == pytest.approx(expected, abs=2.5 / SQRT_NUM_ROWS)


def get_ages_in_days(dates):
    return [(synthetic.AS_OF - day).days for day in dates]


def test_customers_match_schema_and_distributions(spark):
    customers_df = synthetic.make_customers(spark, NUM_ROWS)
    assert customers_df.schema.simpleString() == CUSTOMERS.simpleString()
    ids, names, regions, signup_dates = zip(*collect_rows(customers_df))
    assert sorted(ids) == list(range(1000, 1000 + NUM_ROWS))
    assert list(names) == [f"Cust_{customer_id}" for customer_id in ids]
    assert_proportions(regions, dict.fromkeys(MAIN_REGIONS, 0.25))
    assert set(get_ages_in_days(signup_dates)) == set(range(1096))
    assert fmean(get_ages_in_days(signup_dates)) == pytest.approx(
        547.5, abs=1600 / SQRT_NUM_ROWS
    )


def test_transactions_match_schema_and_distributions(spark):
    transactions_df = synthetic.make_transactions(spark, NUM_ROWS, num_customers=50)
    assert transactions_df.schema.simpleString() == TRANSACTIONS.simpleString()
    ids, customer_ids, dates, amounts, methods, statuses = zip(
        *collect_rows(transactions_df)
    )
    assert sorted(ids) == list(range(1, NUM_ROWS + 1))
    assert set(customer_ids) == set(range(1000, 1050))
    assert set(get_ages_in_days(dates)) == set(range(731))
    assert all(amount == round(amount, 2) for amount in amounts)
    assert fmean(amounts) == pytest.approx(218, abs=4400 / SQRT_NUM_ROWS)
    assert max(amounts) > 200 + 10 * 600
    assert_proportions(
        [amount < 0 for amount in amounts], {True: 0.36944, False: 0.63056}
    )
    assert_proportions(methods, dict.fromkeys(PAYMENT_METHODS, 0.25))
    assert_proportions(statuses, {"": 0.02, "Completed": 0.88, "Refunded": 0.10})
    assert abs(correlation(customer_ids, get_ages_in_days(dates))) < 4 / SQRT_NUM_ROWS


@pytest.mark.parametrize(
    "make", [synthetic.make_customers, synthetic.make_transactions]
)
def test_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch, make):
    rows = sorted(collect_rows(make(spark, 300)))
    assert sorted(collect_rows(make(spark, 300, seed=1))) != rows
    monkeypatch.setattr(synthetic, "ROWS_PER_TASK", 7)
    assert sorted(collect_rows(make(spark, 300))) == rows
