"""Loaders for the standard tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tallyfence import schemas
from tallyfence.operators.transactions import clean, with_region
from tallyfence.storage import files
from tallyfence.storage.scratch import scratch_folder

SCHEMAS = {
    "txns": schemas.TRANSACTIONS,
    "customers": schemas.CUSTOMERS,
    "legacy_txns": schemas.LEGACY_EXTRACT,
    "txn_arrivals": schemas.ARRIVALS,
    "customer_updates": schemas.CUSTOMER_UPDATES,
    "txn_csv_lines": schemas.TEXT_LINES,
    "customer_csv_lines": schemas.TEXT_LINES,
    "report_regions": schemas.build_schema(requested_region=StringType()),
}

REGION = ("region",)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table."""
    return files.join_path(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table with an explicit schema, so query planning opens no files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_ledger_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw transaction and customer tables."""
    return load(spark, data_dir, "txns"), load(spark, data_dir, "customers")


def load_regional_ledger(
    spark: SparkSession, data_dir: str, *extra_columns: str, reused: bool = False
) -> DataFrame:
    """Load the cleaned ledger with ``region``, ``amount`` and any extra columns."""
    ledger, customers = load_ledger_and_customers(spark, data_dir)
    columns = ["region", "amount", *extra_columns]
    return with_region(
        clean(ledger), customers, reused=columns if reused else ()
    ).select(*columns)


def output_folder(spark: SparkSession, output_base: str | None) -> str:
    """Return ``output_base`` if set, otherwise a temporary directory scoped to the application."""
    return output_base or scratch_folder(spark, "output")
