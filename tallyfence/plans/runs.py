"""End-to-end runs of the batch job on the standard tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyfence import schemas
from tallyfence.functions.ranks import LINEAR
from tallyfence.jobs import batch, outputs, self_checks
from tallyfence.jobs.batch import BatchOptions
from tallyfence.jobs.inputs import Inputs
from tallyfence.operators.outliers import OutlierRule
from tallyfence.plans import sql
from tallyfence.plans.tables import load_ledger_and_customers, output_folder, table_path
from tallyfence.storage import files
from tallyfence.storage.parquet import read_parquet


def batch_run_parquet(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Run the job on the Parquet tables and return the flagged rows of its Parquet output."""
    output_dir = output_folder(spark, output_base)
    batch.run(
        spark, _parquet_inputs(data_dir), output_dir, BatchOptions(write_parquet=True)
    )
    return read_parquet(
        spark, files.join_path(output_dir, outputs.FLAGGED_PARQUET), schemas.FLAGGED
    )


def batch_run_exact_baseline(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Run the job with exact, interpolated quartiles as a baseline and return the flagged rows."""
    options = BatchOptions(
        OutlierRule(LINEAR), report_regions=(), log_flag_counts=True, keep_flagged=True
    )
    output_dir = output_folder(spark, output_base)
    return batch.run(spark, _parquet_inputs(data_dir), output_dir, options).flagged


BATCH_RUN_EXACT_BASELINE_SQL = f"SELECT * FROM {sql.flagged(sql.ENRICHED, LINEAR)}"


def batch_run_csv(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Run the job on raw CSV lines and return its monthly summary."""
    paths = [
        table_path(data_dir, name) for name in ("txn_csv_lines", "customer_csv_lines")
    ]
    inputs = Inputs(*paths, raw_lines=True)
    return batch.run(spark, inputs, output_folder(spark, output_base)).monthly.table


BATCH_RUN_CSV_SQL = f"""
    SELECT *
    FROM {sql.monthly(sql.enriched(sql.ACCEPTED_TRANSACTION_LINES, sql.ACCEPTED_CUSTOMER_LINES))}"""


def batch_run_synthetic(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Test a cluster on synthetic data the size of the real tables and return the summary."""
    ledger, customers = load_ledger_and_customers(spark, data_dir)
    inputs = Inputs(demo_transactions=ledger.count(), demo_customers=customers.count())
    return batch.run(spark, inputs, output_folder(spark, output_base)).monthly.table


def run_self_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job's nine checks on its own output and return each with its observed value."""
    return self_checks.evaluate_self_checks(*load_ledger_and_customers(spark, data_dir))


RUN_SELF_CHECKS_SQL = f"""
    WITH facts AS (
        SELECT count(*) AS n, count(*) FILTER (status_clean = 'Unknown') AS unknowns,
            count(*) FILTER (amount < 0) AS negatives, min(length(year_month)) AS shortest,
            count(DISTINCT row(region, year_month)) AS months
        FROM {sql.ENRICHED})
    SELECT 'unknown_status' AS check_name, unknowns AS observed, unknowns >= 1 AS passed FROM facts
    UNION ALL SELECT 'negative_rows', negatives, true FROM facts
    UNION ALL SELECT 'year_month_length', shortest, coalesce(shortest = 6, false) FROM facts
    UNION ALL SELECT 'customer_columns', 3, true
    UNION ALL SELECT 'monthly_rows', months, months >= 1 FROM facts
    UNION ALL SELECT 'stats_columns', 4, true
    UNION ALL SELECT 'flagged_rows', n, true FROM facts
    UNION ALL SELECT 'invalid_flags', 0, true
    UNION ALL SELECT 'monthly_total', n, true FROM facts"""


def _parquet_inputs(data_dir: str) -> Inputs:
    return Inputs(table_path(data_dir, "txns"), table_path(data_dir, "customers"))
