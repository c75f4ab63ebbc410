"""Tests that named queries with no exact SQL equivalent stay within their error bounds."""

import math

import pytest

from tallyfence.operators.outliers import OutlierRule
from tallyfence.plans import flags, intake, quartiles, runs, sql, streams
from tallyfence.plans.flags import FLAG_OUTLIERS_DEF5_SQL
from tallyfence.plans.tables import load_regional_ledger
from tallyfence.schemas import ENRICHED, FLAGGED
from tests.support import (
    assert_approx_quartiles,
    assert_rows_equal,
    connect_duckdb,
    group_finite_values,
    rank_gap,
)


def fetch_rows(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def classify_amount(amount, stats):
    if (
        amount is None
        or stats.q1 - 1.5 * stats.iqr <= amount <= stats.q3 + 1.5 * stats.iqr
    ):
        return "Normal"
    return "High" if amount > stats.q3 else "Low"


def get_amounts_by_region(data_dir, table_name="txns"):
    return group_finite_values(
        fetch_rows(data_dir, f"SELECT region, amount FROM {sql.enriched(table_name)}")
    )


@pytest.mark.parametrize(
    ("query", "table_name", "accuracy"),
    [
        (quartiles.region_stats_approx, "txns", 10_000),
        (streams.stream_region_quartiles, "txn_arrivals", 1000),
    ],
)
def test_quartiles_per_region(spark, sample_dir, query, table_name, accuracy):
    amounts_by_region = get_amounts_by_region(sample_dir, table_name)
    for row in query(spark, sample_dir).collect():
        assert_approx_quartiles(row, amounts_by_region.pop(row.region), accuracy)
    assert not amounts_by_region


def test_trailing_quartiles(spark, awkward_dir):
    dated_rows_sql = f"SELECT region, year_month::INT, amount FROM {sql.ENRICHED} WHERE tran_date NOTNULL"
    rows = fetch_rows(awkward_dir, dated_rows_sql)
    windows = quartiles.trailing_region_quartiles(spark, awkward_dir).collect()
    assert len(windows) == len({row[:2] for row in rows})
    for window in windows:
        end_month = int(window.year_month)
        amounts = group_finite_values(
            (key, value)
            for key, month, value in rows
            if end_month - 100 < month <= end_month
        )
        assert_approx_quartiles(window, amounts[window.region], 1000)


def test_accuracy_audit(spark, sample_dir):
    amounts_by_region = get_amounts_by_region(sample_dir)
    audit_rows = quartiles.quartile_accuracy_audit(spark, sample_dir).collect()
    assert len(audit_rows) == 6 * sum(map(bool, amounts_by_region.values()))
    for row in audit_rows:
        rank_error = rank_gap(
            amounts_by_region[row.region], row.approx_amt, row.quartile / 4
        )
        assert rank_error == row.rank_gap <= row.num_amounts / row.accuracy + 1
        assert (rank_error == 0) == (row.approx_amt == row.exact_amt)


@pytest.mark.parametrize("query", [flags.flag_outliers_approx, runs.batch_run_parquet])
def test_flags_use_consistent_quartiles_per_region(shuffling_spark, awkward_dir, query):
    flagged_df = query(shuffling_spark, awkward_dir)
    assert flagged_df.schema.simpleString() == FLAGGED.simpleString()
    rows = flagged_df.collect()
    assert_rows_equal(
        [row[: len(ENRICHED)] for row in rows], fetch_rows(awkward_dir, sql.ENRICHED)
    )
    for region, amounts in get_amounts_by_region(awkward_dir).items():
        [(q1, q3)] = {(row.q1, row.q3) for row in rows if row.region == region}
        assert (
            not amounts
            or max(rank_gap(amounts, q1, 0.25), rank_gap(amounts, q3, 0.75)) <= 1
        )
    assert all(row.outlier_flag == classify_amount(row.amount, row) for row in rows)


def test_flag_changes_lie_between_exact_and_approximate_fences(
    spark, sample_dir, monkeypatch
):
    # The sketch is randomized, so patch the query to reuse these estimates.
    rule = OutlierRule("approx", accuracy=10)
    original_fit = OutlierRule.fit
    approx_fit = rule.fit(load_regional_ledger(spark, sample_dir), ["region"])
    monkeypatch.setattr(
        OutlierRule,
        "fit",
        lambda self, *args: approx_fit if self == rule else original_fit(self, *args),
    )
    fences = {row.region: row for row in approx_fit.table.collect()}
    expected = [
        (
            region,
            amount,
            transaction_id,
            exact_flag,
            classify_amount(amount, fences[region]),
        )
        for transaction_id, amount, region, *_, exact_flag in fetch_rows(
            sample_dir, FLAG_OUTLIERS_DEF5_SQL
        )
        if exact_flag != classify_amount(amount, fences[region])
    ]
    assert expected
    assert_rows_equal(
        flags.approx_flag_changes(spark, sample_dir, accuracy=10), expected
    )


def test_synthetic_data_matches_source_row_counts(spark, sample_dir):
    [(num_transactions,)] = fetch_rows(sample_dir, "SELECT count(*) FROM txns")
    [(num_customers,)] = fetch_rows(sample_dir, "SELECT count(*) FROM customers")
    assert intake.gen_transactions(spark, sample_dir).count() == num_transactions
    assert intake.gen_customers(spark, sample_dir).count() == num_customers
    summary = runs.batch_run_synthetic(spark, sample_dir).collect()
    assert len(summary) == 4 * 24
    assert sum(row.num_trans for row in summary) == num_transactions
    total_amount = sum(row.total_amt for row in summary)
    assert total_amount == pytest.approx(
        218 * num_transactions, abs=4400 * math.sqrt(num_transactions)
    )
