"""Data quality audits to run on the inputs before relying on the job's results."""

from pyspark.sql import DataFrame, SparkSession

from tallyfence import schemas
from tallyfence.operators import quality
from tallyfence.plans import sql
from tallyfence.plans.tables import load_ledger_and_customers, load
from tallyfence.sources.csv_lines import accepted_rows, parse_lines


def input_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transaction and customer rows that fail each data quality check."""
    return quality.run_input_checks(*load_ledger_and_customers(spark, data_dir))


INPUT_QUALITY_CHECKS_SQL = """
    WITH on_customers AS (
        SELECT count(*) AS checked_rows,
            count(*) - count(DISTINCT customer_id) AS repeated_customer_id,
            count(*) FILTER (coalesce(customer_name, '') = '') AS missing_name,
            count(*) FILTER (coalesce(region, '') = '') AS missing_region
        FROM customers),
    on_txns AS (
        SELECT count(*) AS checked_rows,
            count(*) - count(DISTINCT transaction_id) AS repeated_transaction_id,
            count(*) - count(t.customer_id) AS null_customer_id,
            count(t.customer_id) - count(c.customer_id) AS orphan_customer_id,
            count(*) - count(tran_date) AS null_date,
            count(*) - count(amount) AS null_amount,
            count(*) FILTER (NOT isfinite(amount)) AS non_finite_amount,
            count(*) FILTER (coalesce(status, '') NOT IN ('Completed', 'Refunded'))
                AS invalid_status,
            count(*) FILTER (coalesce(payment_method, '') NOT IN ('Card', 'ACH', 'Check', 'Cash'))
                AS invalid_payment_method,
            count(*) FILTER (tran_date < signup_date) AS before_signup
        FROM txns t LEFT JOIN customers c ON t.customer_id = c.customer_id)
    SELECT check_name, checked_rows, failing_rows, failing_rows = 0 AS passed
    FROM (
        UNPIVOT (FROM on_customers UNION ALL BY NAME FROM on_txns)
        ON COLUMNS(* EXCLUDE checked_rows) INTO NAME check_name VALUE failing_rows)"""


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct statuses, payment methods and regions, flagging unexpected values."""
    return quality.value_domains(*load_ledger_and_customers(spark, data_dir))


VALUE_DOMAINS_SQL = """
    SELECT 'status' AS column_name, status AS column_value, count(*) AS num_rows,
        coalesce(status IN ('Completed', 'Refunded', ''), false) AS is_usual
    FROM txns GROUP BY status
    UNION ALL
    SELECT 'payment_method', payment_method, count(*),
        coalesce(payment_method IN ('Card', 'ACH', 'Check', 'Cash'), false)
    FROM txns GROUP BY payment_method
    UNION ALL
    SELECT 'region', region, count(*), coalesce(region IN ('North', 'South', 'East', 'West'), false)
    FROM customers GROUP BY region"""


def orphan_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction totals for customer ids that are missing from the customer table."""
    return quality.find_orphan_customer_ids(*load_ledger_and_customers(spark, data_dir))


ORPHAN_CUSTOMER_REPORT_SQL = f"""
    SELECT customer_id, 'Unknown_' || customer_id AS customer_name, count(*) AS num_trans,
        sum(amount) AS total_amt, min(tran_date) AS first_date, max(tran_date) AS last_date
    FROM {sql.finite()} ANTI JOIN customers USING (customer_id) GROUP BY ALL"""


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids, distinguishing exact duplicates from conflicting versions."""
    return quality.find_duplicate_ids(load(spark, data_dir, "txns"))


REPEATED_TRANSACTION_IDS_SQL = f"""
    SELECT transaction_id, count(*) AS num_rows,
        count(DISTINCT row({sql.TRANSACTION_COLUMNS})) AS num_versions,
        min(amount) AS min_amt, max(amount) AS max_amt
    FROM {sql.finite()} GROUP BY transaction_id HAVING num_rows > 1"""


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rows and amounts that duplicate customer ids would add through join fan-out."""
    transactions = parse_lines(
        load(spark, data_dir, "txn_csv_lines"), schemas.TRANSACTIONS
    )
    customers = parse_lines(
        load(spark, data_dir, "customer_csv_lines"), schemas.CUSTOMERS
    )
    return quality.measure_lookup_fanout(
        accepted_rows(transactions), accepted_rows(customers)
    )


LOOKUP_FANOUT_AUDIT_SQL = f"""
    WITH repeated AS (
        SELECT customer_id, count(*) AS num_lines,
            count(DISTINCT coalesce(region, 'Unknown')) AS num_regions
        FROM {sql.ACCEPTED_CUSTOMER_LINES} GROUP BY ALL HAVING num_lines > 1)
    SELECT customer_id, num_lines, num_regions, count(transaction_id) AS num_trans,
        (num_lines - 1) * num_trans AS extra_rows, (num_lines - 1) * sum(amount) AS extra_amt
    FROM repeated LEFT JOIN {sql.ACCEPTED_TRANSACTION_LINES} USING (customer_id)
    GROUP BY customer_id, num_lines, num_regions"""


def region_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit region values for variants that differ only in case or leading and trailing spaces."""
    return quality.region_spellings(*load_ledger_and_customers(spark, data_dir))


REGION_SPELLING_AUDIT_SQL = """
    SELECT region, plain_region, count(*) OVER (PARTITION BY plain_region) AS num_spellings,
        num_customers, num_trans
    FROM (
        SELECT region, upper(trim(region, ' ')) AS plain_region,
            count(DISTINCT customer_id) AS num_customers, count(transaction_id) AS num_trans
        FROM customers LEFT JOIN txns USING (customer_id) WHERE region IS NOT NULL GROUP BY ALL)"""


def heavy_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers have at least 1% of transactions and skew metrics and partitions."""
    return quality.find_heavy_hitters(load(spark, data_dir, "txns"), "customer_id")


HEAVY_CUSTOMERS_APPROX_SQL = """
    SELECT customer_id, count(*) AS est_rows, (SELECT count(*) FROM txns) AS total_rows
    FROM txns WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING count(*) * 100 >= (SELECT count(*) FROM txns)"""
