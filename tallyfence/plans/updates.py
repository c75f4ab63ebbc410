"""Incremental updates to stored tables from the backlog of arrivals and customer updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfence.functions.ranks import DISCRETE
from tallyfence.incremental.analysis import IncrementalAnalysis
from tallyfence.incremental.customers import (
    CustomerTable,
    apply_updates,
    summarise_region_changes,
)
from tallyfence.incremental.deliveries import split_by_time
from tallyfence.incremental.ledgers import (
    AppendLedger,
    UpsertLedger,
    get_new_transactions,
)
from tallyfence.incremental.monthly import IncrementalMonthlySummary
from tallyfence.jobs.outputs import reconcile_row_counts, write_monthly
from tallyfence.operators.history import enrich_as_of
from tallyfence.operators.id_sets import build_id_bitmap
from tallyfence.operators.outliers import OutlierRule, find_flag_changes_after_append
from tallyfence.operators.summaries import monthly_summary
from tallyfence.operators.transactions import clean, with_region
from tallyfence.plans import sql
from tallyfence.plans.tables import (
    REGION,
    load_ledger_and_customers,
    load,
    output_folder,
)
from tallyfence.schemas import CUSTOMER_DETAILS, HIGH, LOW
from tallyfence.storage import files

NUM_DELIVERIES = 3

_APPENDED = sql.finite(f"""(
    SELECT *, NULL::BIGINT AS arrival_id FROM txns
    UNION ALL
    SELECT {sql.TRANSACTION_COLUMNS}, arrival_id
    FROM txn_arrivals ANTI JOIN txns USING (transaction_id)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at, arrival_id) = 1)""")

_UPSERTED = sql.finite(f"""(
    SELECT *, NULL::BIGINT AS arrival_id FROM txns ANTI JOIN txn_arrivals USING (transaction_id)
    UNION ALL
    SELECT {sql.TRANSACTION_COLUMNS}, arrival_id FROM txn_arrivals
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at DESC, arrival_id DESC) = 1)""")

_LATEST_UPDATES = """(
    SELECT customer_id, customer_name, region, signup_date, update_id FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY received_at DESC, update_id DESC) = 1)"""


def append_new_transactions(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Append each batch's new transactions to the stored ledger, skipping existing IDs."""
    ledger = AppendLedger(
        spark, files.join_path(output_folder(spark, output_base), "appended_ledger")
    )
    ledger.create(load(spark, data_dir, "txns"))
    for batch in _load_delivery_batches(spark, data_dir, "txn_arrivals"):
        ledger.append(batch)
    return ledger.read()


APPEND_NEW_TRANSACTIONS_SQL = f"SELECT * FROM {_APPENDED}"


def upsert_transactions(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Upsert new and corrected transactions into the stored ledger, keeping the latest version."""
    ledger = UpsertLedger(
        spark, files.join_path(output_folder(spark, output_base), "merged_ledger")
    )
    ledger.create(load(spark, data_dir, "txns"))
    for batch in _load_delivery_batches(spark, data_dir, "txn_arrivals"):
        ledger.merge(batch)
    return ledger.read()


UPSERT_TRANSACTIONS_SQL = f"SELECT * FROM {_UPSERTED}"


def upsert_customers(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Upsert new and changed customers into the stored lookup table, one row per customer."""
    table = CustomerTable(
        spark, files.join_path(output_folder(spark, output_base), "merged_customers")
    )
    table.create(load(spark, data_dir, "customers"))
    for batch in _load_delivery_batches(spark, data_dir, "customer_updates"):
        table.merge(batch)
    return table.read()


UPSERT_CUSTOMERS_SQL = f"""
    SELECT * FROM {_LATEST_UPDATES}
    UNION ALL SELECT *, NULL FROM customers ANTI JOIN customer_updates USING (customer_id)"""


def refresh_monthly_incremental(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Refresh the stored monthly summary incrementally for each batch, without a full rebuild."""
    ledger, customers = load_ledger_and_customers(spark, data_dir)
    path = files.join_path(output_folder(spark, output_base), "monthly_summary")
    summary = IncrementalMonthlySummary(spark, path)
    summary.create(ledger, customers)
    for batch in _load_delivery_batches(spark, data_dir, "txn_arrivals"):
        summary.refresh(batch, customers)
    return summary.read()


REFRESH_MONTHLY_INCREMENTAL_SQL = (
    f"SELECT * FROM {sql.monthly(sql.enriched(_UPSERTED))}"
)


def batch_run_incremental(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Update the flagged rows and monthly summary as transactions and customers change."""
    analysis = IncrementalAnalysis(
        spark, files.join_path(output_folder(spark, output_base), "analysis")
    )
    analysis.create(*load_ledger_and_customers(spark, data_dir))
    input_batches = [
        _load_delivery_batches(spark, data_dir, name)
        for name in ("txn_arrivals", "customer_updates")
    ]
    for arrivals, updates in zip(*input_batches):
        analysis.deliver(arrivals, updates)
    flag = col("outlier_flag")
    reconciled = reconcile_row_counts(
        *analysis.read(), num_high=flag == HIGH, num_low=flag == LOW
    )
    return reconciled.drop("flagged_rows")


BATCH_RUN_INCREMENTAL_SQL = f"""
    SELECT region, year_month, {sql.MEASURES},
        count(*) FILTER (outlier_flag = 'High') AS num_high,
        count(*) FILTER (outlier_flag = 'Low') AS num_low
    FROM {sql.flagged(sql.enriched(_UPSERTED, f"({UPSERT_CUSTOMERS_SQL})"), DISCRETE)}
    GROUP BY ALL"""


def restate_monthly_for_customer_updates(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Write the monthly summary using updated customer regions and return the reassigned totals."""
    ledger, customers = load_ledger_and_customers(spark, data_dir)
    cleaned = clean(ledger)
    updates = load(spark, data_dir, "customer_updates")
    restated = monthly_summary(with_region(cleaned, apply_updates(customers, updates)))
    write_monthly(
        restated, files.join_path(output_folder(spark, output_base), "restated")
    )
    return summarise_region_changes(cleaned, customers, updates)


RESTATE_MONTHLY_FOR_CUSTOMER_UPDATES_SQL = f"""
    SELECT year_month, t.region AS old_region, coalesce(u.region, 'Unknown') AS new_region,
        count(*) AS num_trans, sum(amount) AS total_amt
    FROM {sql.ENRICHED} t JOIN {_LATEST_UPDATES} u USING (customer_id)
    WHERE old_region <> new_region GROUP BY ALL"""


def customer_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each arrival to the customer record in effect when it was received (as-of join)."""
    table_names = ("txn_arrivals", "customers", "customer_updates")
    tables = [load(spark, data_dir, name) for name in table_names]
    columns = [
        "arrival_id",
        "transaction_id",
        "customer_id",
        "amount",
        "year_month",
        "update_id",
    ]
    return clean(enrich_as_of(*tables)).select(*columns, *CUSTOMER_DETAILS.names)


CUSTOMER_AS_OF_LOOKUP_SQL = f"""
    SELECT arrival_id, transaction_id, a.customer_id, amount, year_month, update_id,
        coalesce(customer_name, 'Unknown_' || a.customer_id) AS customer_name,
        coalesce(region, 'Unknown') AS region, signup_date
    FROM {sql.cleaned("txn_arrivals")} a
    LEFT JOIN (FROM customer_updates UNION ALL BY NAME FROM customers) r
        ON r.customer_id = a.customer_id AND coalesce(r.received_at <= a.received_at, true)
    QUALIFY row_number() OVER (
        PARTITION BY arrival_id ORDER BY r.received_at DESC NULLS LAST, update_id DESC) = 1"""


def reflag_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing transactions whose flag changes when appended rows shift the quartiles."""
    ledger, customers = load_ledger_and_customers(spark, data_dir)
    arrivals = load(spark, data_dir, "txn_arrivals")
    new_transactions = get_new_transactions(
        arrivals, build_id_bitmap(ledger, "transaction_id")
    )
    appended = with_region(new_transactions, customers, history=arrivals)
    existing = with_region(
        ledger, customers, reused=["transaction_id", "region", "amount"]
    )
    return find_flag_changes_after_append(
        existing, appended, REGION, OutlierRule(DISCRETE)
    )


REFLAG_AFTER_APPEND_SQL = f"""
    SELECT transaction_id, region, amount, {sql.flag(0.0, "o.q1", "o.q3")} AS old_flag,
        {sql.flag(0.0, "n.q1", "n.q3")} AS new_flag
    FROM {sql.ENRICHED}
    JOIN {sql.stats(sql.ENRICHED, DISCRETE)} o USING (region)
    JOIN {sql.stats(sql.enriched(_APPENDED), DISCRETE)} n USING (region)
    WHERE old_flag <> new_flag"""


def _load_delivery_batches(
    spark: SparkSession, data_dir: str, table: str
) -> list[DataFrame]:
    return split_by_time(load(spark, data_dir, table), NUM_DELIVERIES)
