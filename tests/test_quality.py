"""Tests that data quality checks pass on valid inputs and detect invalid data."""

import pytest
from pyspark.sql.functions import col, lit, when

from tallyfence.operators import quality
from tallyfence.schemas import CUSTOMERS, TRANSACTIONS
from tests.support import (
    FEB,
    JAN,
    NAN,
    assert_rows_equal,
    make_customer,
    make_transaction,
)


def get_failed_checks(table, transactions, customers):
    checks_df = quality.run_input_checks(
        table(transactions, TRANSACTIONS), table(customers, CUSTOMERS)
    )
    results = checks_df.collect()
    assert len(results) == 12
    return {row.check_name: row.failing_rows for row in results if not row.passed}


def test_valid_inputs_pass_all_checks(table):
    assert (
        get_failed_checks(
            table,
            [make_transaction(1), make_transaction(2, -5.0)],
            [make_customer(1, signup=JAN)],
        )
        == {}
    )


def test_invalid_inputs_fail_corresponding_checks(table):
    transactions = [
        make_transaction(1),
        make_transaction(1),
        make_transaction(1),
        make_transaction(2, customer=None),
        make_transaction(3, customer=9),
        make_transaction(4, day=None),
    ]
    transactions += [
        make_transaction(5, None),
        make_transaction(6, NAN),
        make_transaction(7, status=None),
        make_transaction(8, method="card"),
    ]
    transactions += [make_transaction(9, customer=2)]
    customers = [
        make_customer(1),
        make_customer(1),
        make_customer(2, "", None, FEB),
        make_customer(3, None, " "),
    ]
    assert get_failed_checks(table, transactions, customers) == {
        "repeated_customer_id": 1,
        "missing_name": 1,
        "missing_region": 2,
        "repeated_transaction_id": 2,
        "null_customer_id": 1,
        "orphan_customer_id": 1,
        "null_date": 1,
        "null_amount": 1,
        "non_finite_amount": 1,
        "invalid_status": 1,
        "invalid_payment_method": 1,
        "before_signup": 1,
    }


def test_equivalent_duplicates_count_as_one_version(table):
    transactions = [
        make_transaction(1, None),
        make_transaction(1, NAN),
        make_transaction(2, 5.0),
        make_transaction(2, 5.0, status=""),
        make_transaction(2, 7.0),
        make_transaction(3),
    ]
    duplicates_df = quality.find_duplicate_ids(table(transactions, TRANSACTIONS))
    assert_rows_equal(duplicates_df, [(1, 2, 1, None, None), (2, 3, 3, 5.0, 7.0)])


def test_fanout_is_measured_without_materializing_join(spark):
    ids_df = spark.range(200_000).select(lit(1).alias("customer_id"))
    audit_df = quality.measure_lookup_fanout(
        ids_df.withColumn("amount", lit(2.0)), ids_df.withColumn("region", lit("North"))
    )
    extra_rows = 199_999 * 200_000
    assert_rows_equal(
        audit_df, [(1, 200_000, 1, 200_000, extra_rows, 2.0 * extra_rows)]
    )


@pytest.mark.parametrize("first_heavy_row", [0, 49_500, 98_000])
def test_finds_heavy_hitters_regardless_of_row_position(spark, first_heavy_row):
    offset = col("id") - first_heavy_row
    key = (
        when(offset.between(0, 999), -1)
        .when(offset.between(1000, 1998), -2)
        .when(col("id") % 10 > 0, col("id"))
    )
    df = spark.range(100_000, numPartitions=5).select(key.alias("key"))
    assert_rows_equal(quality.find_heavy_hitters(df, "key"), [(-1, 1000, 100_000)])
