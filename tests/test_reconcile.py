"""Tests for reconciling the current and legacy ledgers."""

from datetime import date

import pytest

from tallyfence.jobs import validation
from tallyfence.operators import reconcile
from tallyfence.schemas import CUSTOMERS, TRANSACTIONS
from tests.support import FEB, JAN, assert_rows_equal, make_customer, make_transaction

MAR = date(2024, 3, 1)


def make_transactions_on_dates(transaction_id, *dates):
    return [make_transaction(transaction_id, day=day) for day in dates]


def test_monthly_validation_classifies_matches_and_mismatches(table, log):
    cases = {
        "one cent": ([100.01], [100.02], "match"),
        "no amounts": ([None], [None], "match"),
        "two cents": ([100.01], [100.03], "amount_differs"),
        "lost amount": ([0.0], [None], "amount_differs"),
        "other mean": ([4.0, None], [2.0, 2.0], "amount_differs"),
        "doubled row": ([0.0], [0.0, 0.0], "count_differs"),
        "other signs": ([-1.0, 3.0], [1.0, 1.0], "count_differs"),
        "new": ([1.0], [], "only_current"),
        "old": ([], [1.0], "only_legacy"),
    }
    current_rows, legacy_rows = (
        [
            make_transaction(0, amount, customer_id, day=None)
            for customer_id, case in enumerate(cases.values())
            for amount in case[side]
        ]
        for side in (0, 1)
    )
    customers_df = table(
        [make_customer(*id_and_region) for id_and_region in enumerate(cases)], CUSTOMERS
    )
    findings_df, passed = validation.validate_monthly(
        table(current_rows, TRANSACTIONS),
        table(legacy_rows, TRANSACTIONS),
        customers_df,
    )
    expected = [(region, verdict) for region, (*_, verdict) in cases.items()]
    assert_rows_equal(findings_df.select("region", "verdict"), expected)
    assert not passed
    assert "failed: 8 current and 8 legacy summary rows, 7 mismatches" in log.text


def test_transaction_comparison_classifies_mismatches(table, either_join):
    cases = [
        ([make_transaction(0, 5.0)], [make_transaction(0, 5.01, status="")], None),
        ([make_transaction(1)], [], "only_current"),
        ([], [make_transaction(2)], "only_legacy"),
        ([make_transaction(3, 9.0)] * 3, [make_transaction(3, 9.0)], "count_differs"),
        (
            [make_transaction(4, 1.0)],
            [make_transaction(4, -1.0, day=FEB)],
            "amount_differs",
        ),
        ([make_transaction(5, 0.0)], [make_transaction(5, None)], "amount_differs"),
        (
            [make_transaction(6, customer=2)],
            [make_transaction(6, day=None)],
            "date_differs",
        ),
        (
            [make_transaction(7)],
            [make_transaction(7, customer=None)],
            "customer_differs",
        ),
        (
            make_transactions_on_dates(8, JAN, FEB, MAR),
            make_transactions_on_dates(8, JAN, MAR, MAR),
            "date_differs",
        ),
        (
            make_transactions_on_dates(9, JAN, JAN, MAR, None),
            make_transactions_on_dates(9, JAN, MAR, MAR, MAR),
            None,
        ),
        (
            [make_transaction(10, 1.0), make_transaction(10, 3.0)],
            [make_transaction(10, 2.0)] * 2,
            None,
        ),
    ]
    current_df, legacy_df = (
        table([row for case in cases for row in case[side]], TRANSACTIONS)
        for side in (0, 1)
    )
    findings_df = reconcile.compare_transactions(current_df, legacy_df)
    expected = [(n, verdict) for n, (*_, verdict) in enumerate(cases) if verdict]
    assert_rows_equal(findings_df.select("transaction_id", "verdict"), expected)


def test_flags_are_compared_for_shared_ids_only(table, either_join, log):
    inlier_rows = [make_transaction(n, 10.0 + n % 2 * 10) for n in range(20)]
    current_df = table(
        [
            *inlier_rows,
            make_transaction(20, 99.0),
            make_transaction(21, 99.0),
            make_transaction(22, -99.0),
        ],
        TRANSACTIONS,
    )
    legacy_df = table(
        [
            *inlier_rows,
            make_transaction(20, 9.9),
            make_transaction(22, -99.0),
            make_transaction(22, -99.0),
            make_transaction(23),
        ],
        TRANSACTIONS,
    )
    findings_df, passed = validation.validate_flags(
        current_df, legacy_df, table([make_customer(1)], CUSTOMERS)
    )
    assert_rows_equal(
        findings_df, [(20, "High", 1, 0), (20, "Normal", 0, 1), (22, "Low", 1, 2)]
    )
    assert not passed
    assert (
        "23 current and 24 legacy rows; unmatched ids: 1 only current, 1 only legacy"
        in log.text
    )


@pytest.mark.parametrize(
    "validate", [validation.validate_monthly, validation.validate_flags]
)
def test_identical_ledgers_pass_validation(table, validate):
    ledger_df = table(
        [
            make_transaction(1),
            make_transaction(1),
            make_transaction(2, None, None, None),
            make_transaction(3, 500.0),
        ],
        TRANSACTIONS,
    )
    assert validate(ledger_df, ledger_df, table([make_customer(1)], CUSTOMERS)).passed


def test_stack_rejects_mismatched_columns(table):
    ledger_df = table([make_transaction(1)], TRANSACTIONS)
    with pytest.raises(reconcile.ColumnMismatchError, match="amount, value"):
        reconcile.stack(ledger_df, ledger_df.withColumnRenamed("amount", "value"))


def test_flag_validation_rejects_mismatched_columns(table):
    ledger_df = table([make_transaction(1)], TRANSACTIONS)
    customers_df = table([make_customer(1)], CUSTOMERS)
    with pytest.raises(reconcile.ColumnMismatchError, match="status"):
        validation.validate_flags(ledger_df, ledger_df.drop("status"), customers_df)
