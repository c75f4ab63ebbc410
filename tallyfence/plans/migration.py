"""Validate the migration by reconciling the current ledger with the legacy system's export."""

from pyspark.sql import DataFrame, SparkSession

from tallyfence.functions.ranks import DISCRETE
from tallyfence.jobs import validation
from tallyfence.operators.reconcile import compare_transactions
from tallyfence.operators.transactions import with_finite_amounts
from tallyfence.plans import sql
from tallyfence.plans.tables import load
from tallyfence.sources.legacy import from_legacy

_ROW_VERDICTS = """
    WHEN l.num_trans IS NULL THEN 'only_current'
    WHEN c.num_trans IS NULL THEN 'only_legacy'
    WHEN c.num_trans <> l.num_trans THEN 'count_differs'"""
_TOTALS_APART = """
    (c.total_amt IS NULL) <> (l.total_amt IS NULL)
    OR round(abs(c.total_amt - l.total_amt), 4) > 0.01"""
_FIGURES = """
    coalesce(c.num_trans, 0) AS current_rows, coalesce(l.num_trans, 0) AS legacy_rows,
    c.total_amt AS current_amt, l.total_amt AS legacy_amt"""


def reconcile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the current and legacy ledgers by region and month, with a one-cent tolerance."""
    customers = load(spark, data_dir, "customers")
    return validation.validate_monthly(
        *_load_current_and_legacy(spark, data_dir), customers
    ).findings


RECONCILE_MONTHLY_SQL = f"""
    SELECT coalesce(c.region, l.region) AS region,
        coalesce(c.year_month, l.year_month) AS year_month, {_FIGURES},
        CASE {_ROW_VERDICTS}
            WHEN c.num_negatives <> l.num_negatives THEN 'count_differs'
            WHEN {_TOTALS_APART} OR round(abs(c.avg_amt - l.avg_amt), 4) > 0.01
                THEN 'amount_differs'
            ELSE 'match' END AS verdict
    FROM {sql.monthly(sql.ENRICHED)} c FULL JOIN {sql.monthly(sql.enriched(sql.LEGACY_LEDGER))} l
        ON c.region = l.region AND c.year_month IS NOT DISTINCT FROM l.year_month"""


def reconcile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that differ between the ledgers, to debug a failed monthly validation."""
    return compare_transactions(*_load_current_and_legacy(spark, data_dir))


_PER_ID = """
    transaction_id, count(*) AS num_trans, sum(amount) AS total_amt,
    list_sort(list_distinct(list(tran_date))) AS dates,
    list_sort(list_distinct(list(customer_id))) AS payers"""
RECONCILE_TRANSACTIONS_SQL = f"""
    SELECT transaction_id,
        CASE {_ROW_VERDICTS}
            WHEN {_TOTALS_APART} THEN 'amount_differs'
            WHEN c.dates <> l.dates THEN 'date_differs'
            WHEN c.payers <> l.payers THEN 'customer_differs' END AS verdict,
        {_FIGURES}
    FROM (SELECT {_PER_ID} FROM {sql.finite()} GROUP BY ALL) c
    FULL JOIN (SELECT {_PER_ID} FROM {sql.LEGACY_LEDGER} GROUP BY ALL) l USING (transaction_id)
    WHERE verdict IS NOT NULL"""


def reconcile_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose outlier flag differs between the current and legacy ledgers."""
    customers = load(spark, data_dir, "customers")
    return validation.validate_flags(
        *_load_current_and_legacy(spark, data_dir), customers
    ).findings


RECONCILE_OUTLIER_FLAGS_SQL = f"""
    SELECT transaction_id, outlier_flag, count(*) FILTER (is_current) AS current_rows,
        count(*) FILTER (NOT is_current) AS legacy_rows
    FROM (
        SELECT *, true AS is_current FROM {sql.flagged(sql.ENRICHED, DISCRETE)}
        UNION ALL
        SELECT *, false FROM {sql.flagged(sql.enriched(sql.LEGACY_LEDGER), DISCRETE)})
    WHERE transaction_id IN (
        SELECT transaction_id FROM txns INTERSECT SELECT tran_no FROM legacy_txns)
    GROUP BY ALL HAVING current_rows <> legacy_rows"""


def _load_current_and_legacy(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    current_df = with_finite_amounts(load(spark, data_dir, "txns"))
    return current_df, from_legacy(load(spark, data_dir, "legacy_txns"))
