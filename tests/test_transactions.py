"""Tests for transaction cleaning, customer enrichment and monthly summaries."""

from datetime import date

import pytest

from tallyfence.operators import summaries
from tallyfence.operators.transactions import (
    clean,
    clean_and_enrich,
    filter_by_region,
    with_region,
)
from tallyfence.schemas import CLEANED, CUSTOMERS, ENRICHED, MONTHLY, TRANSACTIONS
from tallyfence.storage.settings import session_settings
from tests.support import (
    FEB,
    INF,
    JAN,
    NAN,
    assert_rows_equal,
    make_customer,
    collect_rows,
    make_transaction,
)

REGIONAL_SCHEMA = "region string, tran_date date, amount double"


def test_status_validation_requires_exact_match(table):
    expected = [("Completed", "Completed"), ("Refunded", "Refunded")]
    expected += [
        (status, "Unknown")
        for status in (None, "", "completed", " Refunded", "Pending")
    ]
    transactions_df = table(
        [make_transaction(1, status=status) for status, _ in expected], TRANSACTIONS
    )
    assert_rows_equal(clean(transactions_df).select("status", "status_clean"), expected)


def test_only_finite_negative_amounts_are_flagged(table):
    amounts = [-0.01, 0.0, -0.0, 5.0, None, NAN, INF, -INF]
    cleaned_df = clean(
        table(
            [make_transaction(n, amount) for n, amount in enumerate(amounts)],
            TRANSACTIONS,
        )
    )
    expected = [(-0.01, 1), (0.0, 0), (0.0, 0), (5.0, 0)] + [(None, 0)] * 4
    assert_rows_equal(cleaned_df.select("amount", "negative_flag"), expected)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Adak"])
def test_year_month_is_independent_of_session_time_zone(spark, table, zone):
    dates = [date(2024, 1, 31), date(2024, 2, 1), date(1, 1, 1), None]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        cleaned_df = clean(
            table([make_transaction(1, day=day) for day in dates], TRANSACTIONS)
        )
        assert_rows_equal(
            cleaned_df.select("year_month"),
            [("202401",), ("202402",), ("000101",), (None,)],
        )


def test_clean_is_idempotent(table):
    cleaned_df = clean(
        table(
            [
                make_transaction(1, NAN, status=""),
                make_transaction(1, -2.0),
                make_transaction(1, -2.0),
            ],
            TRANSACTIONS,
        )
    )
    assert cleaned_df.schema.simpleString() == CLEANED.simpleString()
    assert_rows_equal(clean(cleaned_df), collect_rows(cleaned_df))


def test_unknown_customers_get_defaults(table, either_join):
    customers = [
        make_customer(1, signup=JAN),
        make_customer(2, None, None),
        make_customer(3, "", ""),
        make_customer(4),
    ]
    transactions_df = table(
        [
            make_transaction(0, customer=customer_id)
            for customer_id in (1, 1, 2, 3, 77, None)
        ],
        TRANSACTIONS,
    )
    enriched_df = clean_and_enrich(transactions_df, table(customers, CUSTOMERS))
    assert enriched_df.schema.simpleString() == ENRICHED.simpleString()
    assert_rows_equal(
        enriched_df.select(*CUSTOMERS.names),
        [
            (1, "Ann", "North", JAN),
            (1, "Ann", "North", JAN),
            (2, "Unknown_2", "Unknown", None),
            (3, "", "", None),
            (77, "Unknown_77", "Unknown", None),
            (None, None, "Unknown", None),
        ],
    )


@pytest.mark.parametrize(
    ("wanted", "payers"),
    [("nOrTh", [0, 1]), ("île", [3]), ("UNKNOWN", [4, 5]), ("Polar", [])],
)
def test_region_filter_ignores_case_but_not_spaces(table, wanted, payers):
    regions = ["North", "NORTH", " North", "ÎLE", None]
    customers_df = table(
        [make_customer(n, region) for n, region in enumerate(regions)], CUSTOMERS
    )
    regional_df = with_region(
        table([make_transaction(n, customer=n) for n in range(6)], TRANSACTIONS),
        customers_df,
    )
    assert_rows_equal(
        filter_by_region(regional_df, wanted).select("customer_id"),
        [(n,) for n in payers],
    )


def test_monthly_summary_counts_rows_and_averages_non_null_amounts(table):
    rows = [("North", JAN, 30.0), ("North", JAN, -10.0), ("North", JAN, None)]
    rows += [("North", FEB, None), ("north", JAN, 1.5), ("North", None, 0.0)]
    summary_df = summaries.monthly_summary(table(rows, REGIONAL_SCHEMA))
    assert summary_df.schema.simpleString() == MONTHLY.simpleString()
    assert collect_rows(summary_df.orderBy(*summaries.monthly_order())) == [
        ("North", None, 1, 0.0, 0.0, 0),
        ("North", "202401", 3, 20.0, 10.0, 1),
        ("North", "202402", 1, None, None, 0),
        ("north", "202401", 1, 1.5, 1.5, 0),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_scale_makes_totals_exact(table, partitions):
    amounts_df = table([("North", JAN, 0.1)] * 1000, REGIONAL_SCHEMA).repartition(
        partitions
    )
    assert (
        summaries.monthly_summary(amounts_df, money_scale=2).first().total_amt == 100.0
    )


def test_crosstab_puts_each_amount_in_one_cell(table):
    rows = [
        ("North", JAN, 1.0),
        ("NORTH", JAN, 2.0),
        (" North", JAN, 4.0),
        ("South", FEB, None),
    ]
    monthly_df = summaries.monthly_summary(table(rows, REGIONAL_SCHEMA))
    crosstab_df = summaries.monthly_crosstab(monthly_df, ["North", "South"])
    assert crosstab_df.columns == ["year_month", "north_amt", "south_amt", "other_amt"]
    assert_rows_equal(
        crosstab_df, [("202401", 3.0, None, 4.0), ("202402", None, None, None)]
    )
    with pytest.raises(ValueError, match="Other"):
        summaries.monthly_crosstab(monthly_df, ["Other"])
