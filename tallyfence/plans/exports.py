"""Exports for downstream consumers. Each writes under ``output_base`` and reads the result back."""

from pyspark.sql import DataFrame, SparkSession

from tallyfence import schemas
from tallyfence.functions.ranks import DISCRETE
from tallyfence.jobs import outputs
from tallyfence.operators.outliers import OutlierRule
from tallyfence.operators.transactions import clean
from tallyfence.plans import sql
from tallyfence.plans.ledger import enrich_transactions, monthly_region
from tallyfence.plans.tables import REGION, load, output_folder, load_regional_ledger
from tallyfence.sources import readers, writers
from tallyfence.sources.legacy import with_legacy_dates
from tallyfence.storage import files
from tallyfence.storage.parquet import read_parquet


def export_csv_round_trip(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Export the enriched transactions as CSV, preserving data types and special characters."""
    path = files.join_path(output_folder(spark, output_base), "tx_enriched.csv")
    writers.write_csv(enrich_transactions(spark, data_dir), path)
    return readers.read_csv_export(spark, path, schemas.ENRICHED)


EXPORT_CSV_ROUND_TRIP_SQL = f"""
    SELECT * REPLACE (
        nullif(payment_method, '') AS payment_method, nullif(status, '') AS status,
        nullif(customer_name, '') AS customer_name, nullif(region, '') AS region)
    FROM {sql.ENRICHED}"""


def export_json_lines(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Export cleaned transactions as JSON Lines, which distinguishes empty strings from nulls."""
    path = files.join_path(output_folder(spark, output_base), "tx_clean.json")
    writers.write_json_lines(clean(load(spark, data_dir, "txns")), path)
    return readers.read_json_lines(spark, path, schemas.CLEANED)


EXPORT_JSON_LINES_SQL = f"SELECT * FROM {sql.cleaned()}"


def export_legacy_dates(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Export transactions as CSV for consumers that expect legacy dates such as 01JAN2024."""
    columns = ["transaction_id", "customer_id", "tran_date", "amount", "signup_date"]
    export_df = with_legacy_dates(enrich_transactions(spark, data_dir).select(*columns))
    path = files.join_path(output_folder(spark, output_base), "tx_legacy_dates.csv")
    writers.write_csv(export_df, path)
    return readers.read_csv_export(spark, path, export_df.schema)


EXPORT_LEGACY_DATES_SQL = f"""
    SELECT transaction_id, customer_id,
        coalesce(upper(strftime(tran_date, '%d%b%Y')), '.') AS tran_date, amount,
        coalesce(upper(strftime(signup_date, '%d%b%Y')), '.') AS signup_date
    FROM {sql.ENRICHED}"""


def export_parquet_by_region(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Export the enriched transactions as Parquet partitioned by region."""
    path = files.join_path(output_folder(spark, output_base), "tx_by_region.parquet")
    writers.write_by_region(enrich_transactions(spark, data_dir), path)
    return readers.read_by_region(spark, path, schemas.ENRICHED)


EXPORT_PARQUET_BY_REGION_SQL = f"""
    SELECT * REPLACE (nullif(region, '') AS region) FROM {sql.ENRICHED}"""


def export_monthly_by_region(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Export the monthly summary as Parquet partitioned by region, for the regional offices."""
    path = files.join_path(
        output_folder(spark, output_base), "monthly_by_region.parquet"
    )
    writers.write_by_region(monthly_region(spark, data_dir), path)
    return readers.read_by_region(spark, path, schemas.MONTHLY)


EXPORT_MONTHLY_BY_REGION_SQL = f"""
    SELECT * REPLACE (nullif(region, '') AS region) FROM {sql.monthly(sql.ENRICHED)}"""


def export_monthly_single_file(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Export the monthly summary as one sorted CSV file; ``row_no`` is each row's position."""
    output_dir = output_folder(spark, output_base)
    outputs.write_monthly(monthly_region(spark, data_dir), output_dir, single_file=True)
    path = files.join_path(output_dir, outputs.MONTHLY_CSV)
    export_df = readers.read_csv_export(spark, path, schemas.MONTHLY)
    return readers.with_file_positions(export_df).select("row_no", *export_df.columns)


EXPORT_MONTHLY_SINGLE_FILE_SQL = f"""
    SELECT row_number() OVER (ORDER BY m.region, year_month NULLS FIRST) AS row_no,
        * REPLACE (nullif(region, '') AS region)
    FROM {sql.monthly(sql.ENRICHED)} m"""


def export_sorted_outliers(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Export all flagged transactions as globally sorted CSV files; ``row_no`` gives the order."""
    output_dir = output_folder(spark, output_base)
    outputs.write_flagged_csv(_load_sorted_flagged(spark, data_dir), output_dir)
    path = files.join_path(output_dir, outputs.FLAGGED_CSV)
    export_df = readers.read_csv_export(spark, path, schemas.FLAGGED)
    columns = ["region", "amount", "transaction_id", "outlier_flag"]
    numbered_df = readers.with_file_positions(export_df.select(*columns))
    # Exported regions are never null, so any null read back was an empty string.
    return numbered_df.select("row_no", *columns).fillna("", ["region"])


EXPORT_SORTED_OUTLIERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY region, amount DESC NULLS LAST, transaction_id) AS row_no,
        region, amount, transaction_id, outlier_flag
    FROM {sql.flagged(sql.ENRICHED, DISCRETE)}"""


def export_sorted_parquet(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Export the flagged transactions as sorted Parquet to enable data skipping by region."""
    output_dir = output_folder(spark, output_base)
    outputs.write_flagged_parquet(_load_sorted_flagged(spark, data_dir), output_dir)
    df = read_parquet(
        spark, files.join_path(output_dir, outputs.FLAGGED_PARQUET), schemas.FLAGGED
    )
    columns = ["region", "amount", "transaction_id", "q1", "q3", "outlier_flag"]
    return readers.with_stored_order(df).select("row_no", *columns)


EXPORT_SORTED_PARQUET_SQL = f"""
    SELECT row_number() OVER (ORDER BY region, amount DESC NULLS LAST, transaction_id) AS row_no,
        region, amount, transaction_id, q1, q3, outlier_flag
    FROM {sql.flagged(sql.ENRICHED, DISCRETE)}"""


def _load_sorted_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    rule = OutlierRule(DISCRETE)
    stats = rule.fit(load_regional_ledger(spark, data_dir, reused=True), REGION)
    flagged_df = rule.apply(enrich_transactions(spark, data_dir), stats, REGION)
    return outputs.prepare_flagged_export(flagged_df, stats)
