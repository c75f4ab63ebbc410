"""Queries for the cleaned and enriched ledger, its summaries and the regional reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyfence.functions.ranks import DISCRETE
from tallyfence.jobs import reporting
from tallyfence.operators import reports, summaries, transactions
from tallyfence.operators.ordering import first_rows
from tallyfence.operators.outliers import OutlierRule, flag_outliers, flag_totals
from tallyfence.plans import sql
from tallyfence.plans.tables import (
    REGION,
    load_ledger_and_customers,
    load,
    load_regional_ledger,
)
from tallyfence.storage.scratch import snapshot


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a normalized status, a negative-amount flag and the month to each transaction."""
    return transactions.clean(load(spark, data_dir, "txns"))


CLEAN_TRANSACTIONS_SQL = f"SELECT * FROM {sql.cleaned()}"


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned transactions with the customer's name, region and signup date."""
    return transactions.clean_and_enrich(*load_ledger_and_customers(spark, data_dir))


ENRICH_TRANSACTIONS_SQL = f"SELECT * FROM {sql.ENRICHED}"


def filter_region_ci(
    spark: SparkSession, data_dir: str, region: str = "nOrTh"
) -> DataFrame:
    """Filter transactions by a case-insensitive match on ``region``."""
    ledger = transactions.with_finite_amounts(load(spark, data_dir, "txns"))
    regional_df = transactions.with_region(ledger, load(spark, data_dir, "customers"))
    return transactions.filter_by_region(regional_df, region)


FILTER_REGION_CI_SQL = f"""
    SELECT {sql.TRANSACTION_COLUMNS}, region FROM {sql.ENRICHED} WHERE upper(region) = 'NORTH'"""


def monthly_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean of the transactions, and the negative ones, per region and month."""
    return summaries.monthly_summary(load_regional_ledger(spark, data_dir, "tran_date"))


MONTHLY_REGION_SQL = f"SELECT * FROM {sql.monthly(sql.ENRICHED)}"


def monthly_preview(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the first ``size`` rows of the sorted monthly summary without exporting it."""
    return first_rows(monthly_region(spark, data_dir), summaries.monthly_order(), size)


MONTHLY_PREVIEW_SQL = f"""
    SELECT *, (row_number() OVER (ORDER BY region, year_month NULLS FIRST))::INT AS row_no
    FROM {sql.monthly(sql.ENRICHED)} QUALIFY row_no <= 10"""


def monthly_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly totals to one row per month and one column per region."""
    return summaries.monthly_crosstab(monthly_region(spark, data_dir))


MONTHLY_CROSSTAB_SQL = f"""
    SELECT year_month,
        sum(amount) FILTER (upper(region) = 'NORTH') AS north_amt,
        sum(amount) FILTER (upper(region) = 'SOUTH') AS south_amt,
        sum(amount) FILTER (upper(region) = 'EAST') AS east_amt,
        sum(amount) FILTER (upper(region) = 'WEST') AS west_amt,
        sum(amount) FILTER (upper(region) = 'UNKNOWN') AS unknown_amt,
        sum(amount) FILTER (upper(region) NOT IN ('NORTH', 'SOUTH', 'EAST', 'WEST', 'UNKNOWN'))
            AS other_amt
    FROM {sql.ENRICHED} GROUP BY ALL"""


def status_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each region by payment method and status, with refund and unknown-status rates."""
    ledger = load_regional_ledger(spark, data_dir, "payment_method", "status_clean")
    return summaries.status_breakdown(ledger)


STATUS_PAYMENT_SUMMARY_SQL = f"""
    SELECT *, num_trans / sum(num_trans) OVER (PARTITION BY region, payment_method) AS status_share
    FROM (
        SELECT region, payment_method, status_clean, {sql.MEASURES}
        FROM {sql.ENRICHED} GROUP BY ALL)"""


def region_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return summary statistics by outlier flag for each requested region."""
    ledger = load_regional_ledger(spark, data_dir, reused=True)
    totals = flag_totals(flag_outliers(ledger, REGION, rule=OutlierRule(DISCRETE)))
    report = reports.flag_report(
        snapshot(totals), load(spark, data_dir, "report_regions")
    )
    reporting.log_flag_report(report)
    return report


REGION_REPORT_SUMMARY_SQL = f"""
    SELECT requested_region, outlier_flag, count(outlier_flag) AS num_trans,
        avg(amount) AS avg_amt, sum(amount) AS total_amt,
        min(amount) AS min_amt, max(amount) AS max_amt
    FROM (SELECT DISTINCT requested_region FROM report_regions)
    LEFT JOIN {sql.flagged(sql.ENRICHED, "discrete")} ON upper(region) = upper(requested_region)
    GROUP BY ALL"""


def region_report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return monthly totals for each requested region."""
    requested_regions = load(spark, data_dir, "report_regions")
    report = reports.monthly_report(
        snapshot(monthly_region(spark, data_dir)), requested_regions
    )
    reporting.log_monthly_report(report)
    return report


REGION_REPORT_MONTHLY_SQL = f"""
    SELECT requested_region, region, year_month, sum(amount) AS total_amt
    FROM (SELECT DISTINCT requested_region FROM report_regions)
    JOIN {sql.ENRICHED} ON upper(region) = upper(requested_region)
    GROUP BY ALL"""
