"""Streaming jobs that process all available data in the standard tables and then stop.

When rerun with the same ``output_base``, each job processes only files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfence import schemas
from tallyfence.functions.ranks import DISCRETE
from tallyfence.plans import sql
from tallyfence.plans.tables import (
    SCHEMAS,
    load_ledger_and_customers,
    load,
    output_folder,
    table_path,
)
from tallyfence.storage import files
from tallyfence.streaming import arrivals, ingest
from tallyfence.streaming.runtime import StreamSink, StreamSource

_ENRICHED_ARRIVALS = sql.enriched("txn_arrivals")


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Ingest transaction CSV lines incrementally and return the per-file load log."""
    sink = _build_sink(spark, output_base, "csv_ingest")
    ingest.ingest_lines(
        _build_source(spark, data_dir, "txn_csv_lines"), sink
    ).awaitTermination()
    return ingest.read_load_log(sink)


STREAM_CSV_INGEST_SQL = f"""
    SELECT file_name, count(transaction_id) AS num_accepted,
        count(line_no) - count(transaction_id) AS num_rejected,
        sum(amount) FILTER (transaction_id IS NOT NULL) AS total_amt
    FROM (SELECT DISTINCT file_name FROM txn_csv_lines)
    LEFT JOIN {sql.PARSED_TRANSACTION_LINES} USING (file_name) GROUP BY ALL"""


def stream_clean_enrich(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Clean incoming transactions, join customer details and append the result to a table."""
    sink = _build_sink(spark, output_base, "enriched_arrivals")
    customers = load(spark, data_dir, "customers")
    arrivals.enrich_arrivals(
        _build_source(spark, data_dir), customers, sink
    ).awaitTermination()
    return sink.read_rows(arrivals.ENRICHED_ARRIVALS)


STREAM_CLEAN_ENRICH_SQL = f"SELECT * EXCLUDE received_at FROM {_ENRICHED_ARRIVALS}"


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Deduplicate arrivals to one row per transaction version so resends do not inflate totals."""
    sink = _build_sink(spark, output_base, "distinct_arrivals")
    arrivals.drop_resends(_build_source(spark, data_dir), sink).awaitTermination()
    return sink.read_rows(schemas.TRANSACTIONS)


STREAM_DROP_RESENDS_SQL = f"""
    SELECT DISTINCT {sql.TRANSACTION_COLUMNS} FROM {sql.finite("txn_arrivals")}"""


def stream_monthly_region(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Maintain a running summary of incoming transactions by region and month."""
    sink = _build_sink(spark, output_base, "monthly_arrivals")
    customers = load(spark, data_dir, "customers")
    arrivals.summarise_months(
        _build_source(spark, data_dir), customers, sink
    ).awaitTermination()
    return sink.read_summary(schemas.MONTHLY)


STREAM_MONTHLY_REGION_SQL = f"SELECT * FROM {sql.monthly(_ENRICHED_ARRIVALS)}"


def stream_region_quartiles(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Maintain quartiles per region over the arrivals, with a rank error of at most 1 in 1,000."""
    sink = _build_sink(spark, output_base, "arrival_quartiles")
    customers = load(spark, data_dir, "customers")
    arrivals.track_quartiles(
        _build_source(spark, data_dir), customers, sink
    ).awaitTermination()
    return sink.read_summary(schemas.REGION_STATS)


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Emit an alert for each arrival outside its region's fences, as computed from the ledger."""
    sink = _build_sink(spark, output_base, "outlier_alerts")
    ledger, customers = load_ledger_and_customers(spark, data_dir)
    source = _build_source(spark, data_dir)
    arrivals.alert_on_outliers(source, ledger, customers, sink).awaitTermination()
    return sink.read_rows(arrivals.ALERTS)


STREAM_OUTLIER_ALERTS_SQL = f"""
    SELECT arrival_id, transaction_id, customer_id, region, amount, q1, q3, outlier_flag
    FROM {sql.flagged(_ENRICHED_ARRIVALS, DISCRETE, fitted_on=sql.ENRICHED)}
    WHERE outlier_flag <> 'Normal'"""


def _build_source(
    spark: SparkSession, data_dir: str, table: str = "txn_arrivals"
) -> StreamSource:
    return StreamSource(spark, table_path(data_dir, table), SCHEMAS[table])


def _build_sink(spark: SparkSession, output_base: str | None, name: str) -> StreamSink:
    return StreamSink(spark, files.join_path(output_folder(spark, output_base), name))
