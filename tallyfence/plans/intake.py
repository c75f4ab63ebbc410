"""Ingestion queries for raw CSV lines, the legacy extract and synthetic tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyfence import schemas
from tallyfence.jobs import loads
from tallyfence.plans import sql
from tallyfence.plans.tables import load, output_folder, table_path
from tallyfence.sources import csv_lines, synthetic


def load_transactions_csv(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Load raw transaction lines into typed rows without failing on malformed lines or fields."""
    lines = load(spark, data_dir, "txn_csv_lines")
    return loads.load_transactions(lines, output_folder(spark, output_base))


LOAD_TRANSACTIONS_CSV_SQL = f"SELECT * FROM {sql.ACCEPTED_TRANSACTION_LINES}"


def load_customers_csv(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Load raw customer lines into a lookup table deduplicated by customer id."""
    lines = load(spark, data_dir, "customer_csv_lines")
    return loads.load_customers(lines, output_folder(spark, output_base))


LOAD_CUSTOMERS_CSV_SQL = f"""
    SELECT customer_id, customer_name, region, signup_date,
        count(*) OVER (PARTITION BY customer_id) AS num_lines
    FROM {sql.ACCEPTED_CUSTOMER_LINES}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1"""


def csv_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines and unparsable fields in the transaction files for upstream fixes."""
    lines = load(spark, data_dir, "txn_csv_lines")
    return csv_lines.list_parse_errors(lines, schemas.TRANSACTIONS)


CSV_FAULT_REPORT_SQL = f"""
    WITH parsed AS {sql.PARSED_TRANSACTION_LINES}
    SELECT file_name, line_no, 'malformed' AS fault, line_text AS bad_text
    FROM parsed WHERE f IS NULL
    UNION ALL SELECT file_name, line_no, 'bad_transaction_id', coalesce(f[1], '')
    FROM parsed WHERE f IS NOT NULL AND transaction_id IS NULL
    UNION ALL SELECT file_name, line_no, 'bad_customer_id', f[2]
    FROM parsed WHERE f[2] IS NOT NULL AND customer_id IS NULL
    UNION ALL SELECT file_name, line_no, 'bad_date', f[3]
    FROM parsed WHERE f[3] IS NOT NULL AND tran_date IS NULL
    UNION ALL SELECT file_name, line_no, 'bad_amount', f[4]
    FROM parsed WHERE f[4] IS NOT NULL AND amount IS NULL"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each transaction file to detect schema drift."""
    lines = load(spark, data_dir, "txn_csv_lines")
    return csv_lines.infer_types(lines, len(schemas.TRANSACTIONS))


INFER_CSV_TYPES_SQL = f"""
    SELECT file_name, column_no::INT AS column_no,
        CASE WHEN count(x) = 0 THEN 'string'
            WHEN count(x) = count(TRY_CAST({sql.csv_integer("x")} AS INT)) THEN 'int'
            WHEN count(x) = count({sql.csv_integer("x")}) THEN 'bigint'
            WHEN count(nullif(x, 'NaN')) = count({sql.csv_amount("x")}) THEN 'double'
            WHEN count(x) > count({sql.csv_date("x")}) THEN 'string'
            WHEN max(length(x)) = 10 THEN 'date'
            WHEN bool_and(regexp_full_match(x[11:], '(.([01][0-9]|2[0-3])(:[0-5][0-9]){{2}})?'))
                THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
        count(x) AS num_values
    FROM (
        SELECT file_name, unnest(f) AS x, generate_subscripts(f, 1) AS column_no
        FROM {sql.csv_fields("txn_csv_lines", 6)})
    GROUP BY ALL"""


def load_legacy_extract(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Load the legacy extract, mapping its column names and formats to the transaction schema."""
    legacy_df = spark.read.parquet(table_path(data_dir, "legacy_txns"))
    return loads.load_legacy(legacy_df, output_folder(spark, output_base))


LOAD_LEGACY_EXTRACT_SQL = f"SELECT * FROM {sql.LEGACY_LEDGER}"


def gen_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic synthetic customer table with the same row count as the input."""
    return synthetic.make_customers(spark, load(spark, data_dir, "customers").count())


def gen_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic synthetic ledger with the same row count as the input."""
    row_counts = [load(spark, data_dir, name).count() for name in ("txns", "customers")]
    return synthetic.make_transactions(spark, *row_counts)
