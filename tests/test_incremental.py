"""Tests for incremental tables with replayed, out-of-order and interrupted batches."""

import random
from contextlib import contextmanager
from datetime import datetime

import pytest

from tallyfence.incremental.analysis import IncrementalAnalysis
from tallyfence.incremental.customers import CustomerTable, DuplicateCustomerError
from tallyfence.incremental.deliveries import split_by_time
from tallyfence.incremental.ledgers import AppendLedger, UpsertLedger
from tallyfence.incremental.monthly import IncrementalMonthlySummary
from tallyfence.jobs.batch import flag_ledger
from tallyfence.operators.summaries import monthly_summary
from tallyfence.operators.transactions import clean, with_region
from tallyfence.schemas import ARRIVALS, CUSTOMER_UPDATES, CUSTOMERS, TRANSACTIONS
from tallyfence.storage import files, sizes
from tests.support import (
    FEB,
    JAN,
    NAN,
    make_arrival,
    assert_rows_equal,
    make_customer,
    sum_plan_metric,
    get_parquet_codecs,
    get_executed_plan,
    collect_rows,
    make_transaction,
)

INITIAL_TRANSACTIONS = [
    make_transaction(1, 10.0),
    make_transaction(1, 10.0),
    make_transaction(2, -20.0, day=FEB),
    make_transaction(3, NAN),
    make_transaction(3, NAN),
]
ARRIVAL_BATCHES = [
    [
        make_arrival(1, 1, 4, 40.0),
        make_arrival(2, 1, 4, 41.0),
        make_arrival(3, 2, 1, 1e20),
    ],
    [make_arrival(4, 3, 1, 11.01), make_arrival(5, 3, 5, 50.0)],
    [make_arrival(6, 4, 2, 22.0), make_arrival(0, 5, 5, None)],
]
EXPECTED_LATEST_ROWS = [
    (1, 11.01, 4),
    (2, 22.0, 6),
    (3, None, None),
    (3, None, None),
    (4, 41.0, 2),
    (5, None, 0),
]
BATCH_ORDERINGS = [(0, 1, 2), (2, 2, 0, 1, 0)]


@contextmanager
def stopped_before_commit():
    """Interrupt the enclosed operation after it writes its data but before it commits."""

    def raise_interrupted(*_args):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", raise_interrupted)
        yield


def read_amounts(ledger):
    return ledger.read().select("transaction_id", "amount", "arrival_id")


def update(update_id, hour, *customer_fields):
    return update_id, datetime(2026, 1, 1, hour), *make_customer(*customer_fields)


def test_append_keeps_first_arrivals_without_rewriting_files(
    spark, table, tmp_path, either_join
):
    ledger = AppendLedger(spark, str(tmp_path))
    ledger.create(table(INITIAL_TRANSACTIONS, TRANSACTIONS))
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    initial_rows = collect_rows(read_amounts(ledger))
    with stopped_before_commit():
        ledger.append(table(ARRIVAL_BATCHES[0], ARRIVALS))
    for batch_index in (0, 1, 1, 2):
        ledger.append(table(ARRIVAL_BATCHES[batch_index], ARRIVALS))
    ledger.create(table(INITIAL_TRANSACTIONS, TRANSACTIONS))
    assert len(initial_rows) == len(INITIAL_TRANSACTIONS)
    assert_rows_equal(read_amounts(ledger), [*initial_rows, (4, 40.0, 1), (5, 50.0, 5)])
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
    )


@pytest.mark.parametrize("order", BATCH_ORDERINGS)
def test_upsert_keeps_latest_arrival_regardless_of_batch_order(
    spark, table, tmp_path, order
):
    ledger = UpsertLedger(spark, str(tmp_path))
    ledger.create(table(INITIAL_TRANSACTIONS, TRANSACTIONS))
    for batch_index in order:
        ledger.merge(table(ARRIVAL_BATCHES[batch_index], ARRIVALS))
    assert_rows_equal(read_amounts(ledger), EXPECTED_LATEST_ROWS)


def test_interrupted_merge_and_compaction_preserve_rows(
    spark, table, tmp_path, either_join
):
    ledger = UpsertLedger(spark, str(tmp_path))
    ledger.create(table(INITIAL_TRANSACTIONS, TRANSACTIONS))
    ledger.merge(table(ARRIVAL_BATCHES[1], ARRIVALS))
    committed_rows = collect_rows(read_amounts(ledger))
    with stopped_before_commit():
        ledger.merge(table(ARRIVAL_BATCHES[2], ARRIVALS))
    ledger.compact()
    assert_rows_equal(read_amounts(ledger), committed_rows)
    ledger.merge(table(ARRIVAL_BATCHES[2] + ARRIVAL_BATCHES[0], ARRIVALS))
    assert_rows_equal(read_amounts(ledger), EXPECTED_LATEST_ROWS)


def test_append_and_merge_require_existing_ledger(spark, table, tmp_path):
    path = str(tmp_path)
    for write_batch in (
        AppendLedger(spark, path).append,
        UpsertLedger(spark, path).merge,
    ):
        with pytest.raises(FileNotFoundError):
            write_batch(table(ARRIVAL_BATCHES[0], ARRIVALS))


@pytest.mark.parametrize("order", BATCH_ORDERINGS)
def test_summary_refresh_retracts_replaced_rows(spark, table, tmp_path, order):
    customers_df = table([make_customer(1)], CUSTOMERS)
    summary = IncrementalMonthlySummary(spark, str(tmp_path))
    summary.create(table(INITIAL_TRANSACTIONS, TRANSACTIONS), customers_df)
    with stopped_before_commit():
        summary.refresh(table(ARRIVAL_BATCHES[0], ARRIVALS), customers_df)
    initial_summary = [
        ("North", "202401", 4, 20.0, 10.0, 0),
        ("North", "202402", 1, -20.0, -20.0, 1),
    ]
    assert_rows_equal(summary.read(), initial_summary)
    for batch_index in order:
        summary.refresh(table(ARRIVAL_BATCHES[batch_index], ARRIVALS), customers_df)
    assert_rows_equal(summary.read(), [("North", "202401", 6, 74.01, 24.67, 0)])


def test_monthly_total_is_null_when_only_null_amounts_remain(spark, table, tmp_path):
    customers_df = table([make_customer(1)], CUSTOMERS)
    summary = IncrementalMonthlySummary(spark, str(tmp_path))
    summary.create(
        table([make_transaction(1, 0.0), make_transaction(2, None)], TRANSACTIONS),
        customers_df,
    )
    summary.refresh(
        table([make_arrival(1, 1, 1, 0.0, day=FEB)], ARRIVALS), customers_df
    )
    expected = [
        ("North", "202401", 1, None, None, 0),
        ("North", "202402", 1, 0.0, 0.0, 0),
    ]
    assert_rows_equal(summary.read(), expected)


def test_random_incremental_refreshes_match_full_rebuild(spark, table, tmp_path):
    rng = random.Random(1)

    def generate_transaction_fields():
        amount = rng.choice([None, NAN, 0.0, 0.0, -2.5, 12.25, 1e15])
        return (
            rng.randrange(400),
            amount,
            rng.randrange(60),
            rng.choice([JAN, FEB, None]),
        )

    initial_rows = [
        make_transaction(*generate_transaction_fields()) for _ in range(300)
    ]
    arrivals = [
        make_arrival(n, rng.randrange(5), *generate_transaction_fields())
        for n in range(450)
    ]
    customers_df = table([make_customer(n, str(n)) for n in range(50)], CUSTOMERS)
    summary = IncrementalMonthlySummary(spark, str(tmp_path))
    summary.create(table(initial_rows, TRANSACTIONS), customers_df)
    for batch in (arrivals[300:], arrivals[:200], arrivals[150:350]):
        summary.refresh(table(batch, ARRIVALS), customers_df)
    latest_by_id = {
        row[2]: row[2:] for row in sorted(arrivals, key=lambda row: (row[1], row[0]))
    }
    unchanged_rows = [row for row in initial_rows if row[0] not in latest_by_id]
    rebuilt_df = table([*unchanged_rows, *latest_by_id.values()], TRANSACTIONS)
    assert_rows_equal(
        summary.read(),
        collect_rows(monthly_summary(with_region(clean(rebuilt_df), customers_df))),
    )


@pytest.fixture
def long_ledger(spark, table, tmp_path):
    """Create a ledger with transaction IDs 0 to 63,999, stored in 16 files."""
    ids_df = spark.range(64_000, numPartitions=16).toDF("transaction_id")
    ledger = UpsertLedger(spark, str(tmp_path))
    ledger.create(ids_df.unionByName(table([], TRANSACTIONS), allowMissingColumns=True))
    return ledger


@pytest.mark.parametrize(
    ("ids", "num_files"), [([70_000], 0), ([5, 63_000, 70_000], 2)]
)
def test_scans_only_files_containing_updated_rows(long_ledger, table, ids, num_files):
    batch_df = table([make_arrival(n, 1, n) for n in ids], ARRIVALS)
    with long_ledger.commits.commit() as commit:
        upserts_df = long_ledger.write_winners(commit, batch_df, batch_df)
    replaced_df = long_ledger.replaced_by(upserts_df.checkpoint())
    assert (
        sum_plan_metric(replaced_df, "Scan parquet", "numOutputRows")
        == 4000 * num_files
    )
    assert replaced_df.count() == num_files


def test_read_shuffles_only_potentially_updated_rows(long_ledger, table, monkeypatch):
    ids = [*range(0, 64_000, 100), *range(64_000, 80_000)]
    long_ledger.merge(table([make_arrival(n, 1, n) for n in ids], ARRIVALS))
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 10_000)
    current_df = long_ledger.read()
    assert (
        640
        <= sum_plan_metric(current_df, "Exchange", "shuffleRecordsWritten") - len(ids)
        < 6400
    )
    assert sorted(row.transaction_id for row in current_df.collect()) == list(
        range(80_000)
    )


def test_correction_retracts_row_from_previous_region(spark, table, tmp_path):
    summary = IncrementalMonthlySummary(spark, str(tmp_path))
    summary.create(
        table([make_transaction(1, 10.0)], TRANSACTIONS),
        table([make_customer(1, "North")], CUSTOMERS),
    )
    updated_customers_df = table([make_customer(1, "South")], CUSTOMERS)
    summary.refresh(
        table([make_arrival(1, 1, 1, 12.0)], ARRIVALS), updated_customers_df
    )
    assert_rows_equal(summary.read(), [("South", "202401", 1, 12.0, 12.0, 0)])
    summary.compact()
    summary.refresh(
        table([make_arrival(2, 2, 1, 13.0)], ARRIVALS), table([], CUSTOMERS)
    )
    assert_rows_equal(summary.read(), [("Unknown", "202401", 1, 13.0, 13.0, 0)])


def test_region_change_updates_flags_and_summary_after_retry(spark, table, tmp_path):
    analysis = IncrementalAnalysis(spark, str(tmp_path))
    initial_rows = [
        *(make_transaction(n, 10.0) for n in range(4)),
        make_transaction(4, 99.0, customer=2),
    ]
    customers_df = table([make_customer(1), make_customer(2, "South")], CUSTOMERS)
    analysis.create(table(initial_rows, TRANSACTIONS), customers_df)
    region_update_df = table([update(1, 1, 2, "North")], CUSTOMER_UPDATES)
    with stopped_before_commit():
        analysis.deliver(updates=region_update_df)
    assert analysis.read()[1].count() == 2
    analysis.deliver(updates=region_update_df)
    flagged_df, monthly_df = analysis.read()
    assert_rows_equal(
        flagged_df.filter("outlier_flag = 'High'").select("transaction_id"), [(4,)]
    )
    assert_rows_equal(monthly_df, [("North", "202401", 5, 139.0, 27.8, 0)])


def test_latest_arrivals_are_computed_once_per_batch(
    spark, table, tmp_path, monkeypatch
):
    plans = []

    def flag_ledger_spy(transactions, *args):
        plans.append(get_executed_plan(transactions))
        return flag_ledger(transactions, *args)

    analysis = IncrementalAnalysis(spark, str(tmp_path))
    analysis.create(
        table(INITIAL_TRANSACTIONS, TRANSACTIONS), table([make_customer(1)], CUSTOMERS)
    )
    monkeypatch.setattr("tallyfence.incremental.analysis.flag_ledger", flag_ledger_spy)
    analysis.deliver(
        table([row for batch in ARRIVAL_BATCHES for row in batch], ARRIVALS)
    )
    assert ["hashpartitioning" in plan for plan in plans] == [False]
    assert_rows_equal(
        analysis.read()[0].select("transaction_id", "amount"),
        [row[:2] for row in EXPECTED_LATEST_ROWS],
    )
    assert get_parquet_codecs(tmp_path) == {"ZSTD"}


def test_late_customer_updates_do_not_overwrite_newer_ones(
    spark, table, tmp_path, either_join
):
    customer_table = CustomerTable(spark, str(tmp_path))
    customer_table.create(table([make_customer(1), make_customer(2)], CUSTOMERS))
    newer_updates = [update(1, 5, 1, "East"), update(2, 5, 1, None)]
    older_updates = [update(3, 1, 1, "West"), update(4, 1, 3, "South")]
    for batch in (newer_updates, older_updates, newer_updates):
        customer_table.merge(table(batch, CUSTOMER_UPDATES))
    regions_df = customer_table.read().select("customer_id", "region", "update_id")
    assert_rows_equal(regions_df, [(1, None, 2), (2, "North", None), (3, "South", 4)])


def test_customer_table_rejects_duplicate_ids(spark, table, tmp_path):
    customer_table = CustomerTable(spark, str(tmp_path))
    with pytest.raises(DuplicateCustomerError):
        customer_table.create(
            table([make_customer(1), make_customer(1, "South")], CUSTOMERS)
        )
    assert customer_table.read().isEmpty()


@pytest.mark.parametrize("hours", [[], [7] * 5, [n % 24 for n in range(90)]])
def test_split_by_time_keeps_all_rows_in_chronological_batches(table, hours):
    backlog_df = table(
        [make_arrival(n, hour, n) for n, hour in enumerate(hours)], ARRIVALS
    )
    batches = split_by_time(backlog_df, 3)
    hours_by_batch = [
        sorted(row.received_at.hour for row in batch_df.collect())
        for batch_df in batches
    ]
    assert len(hours_by_batch) == 3
    assert sum(hours_by_batch, []) == sorted(hours)
    assert sum(len(set(batch_hours)) for batch_hours in hours_by_batch) == len(
        set(hours)
    )
    assert all(hours_by_batch) == (len(set(hours)) >= 3)
