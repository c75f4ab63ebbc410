"""Configure and read a run's transaction and customer inputs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfence.jobs import loads
from tallyfence.jobs.loads import CUSTOMER_LINES_FOLDER, TRANSACTION_LINES_FOLDER
from tallyfence.jobs.parallel import run_concurrently
from tallyfence.operators.id_sets import count_duplicate_rows
from tallyfence.schemas import CUSTOMERS, TRANSACTIONS
from tallyfence.sources import csv_lines, readers, synthetic
from tallyfence.storage import files
from tallyfence.storage.scratch import scratch_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inputs:
    """The paths or URIs of the two inputs; an omitted input defaults to synthetic demo data.

    Columns are resolved by name, and the two mappings give the source names of any that differ from
    the schema. Each CSV line is validated independently, and malformed lines are quarantined.
    With ``raw_lines``, fields are resolved by position, and a path may point to a Parquet table of
    lines. With ``multi_line``, quoted fields may span lines, and a malformed record fails the run.
    """

    transactions_path: str | None = None
    customers_path: str | None = None
    raw_lines: bool = False
    multi_line: bool = False
    transaction_columns: Mapping[str, str] = field(default_factory=dict)
    customer_columns: Mapping[str, str] = field(default_factory=dict)
    demo_transactions: int = synthetic.DEFAULT_TRANSACTIONS
    demo_customers: int = synthetic.DEFAULT_CUSTOMERS

    def __post_init__(self) -> None:
        if self.raw_lines and self.multi_line:
            raise ValueError(
                "Raw lines are checked one by one, so their fields cannot span lines"
            )
        unknown_columns = self.transaction_columns.keys() - TRANSACTIONS.names
        unknown_columns |= self.customer_columns.keys() - CUSTOMERS.names
        if unknown_columns:
            raise ValueError(
                f"Cannot map to unknown columns: {', '.join(sorted(unknown_columns))}"
            )

    def read(
        self, spark: SparkSession, output_base: str | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read the transactions and customers, staging validated lines under ``output_base``.

        A run scans each input several times, so CSV is parsed once and then read from Parquet.
        """
        transactions, customers = run_concurrently(
            spark,
            lambda: self._transactions(spark, output_base),
            lambda: self._customers(spark, output_base),
        )
        return transactions, customers

    def _transactions(self, spark: SparkSession, base: str | None) -> DataFrame:
        path = self.transactions_path
        column_map = self.transaction_columns
        if path is None:
            return synthetic.make_transactions(
                spark, self.demo_transactions, self.demo_customers
            )
        return self._load(
            spark, path, TRANSACTIONS, column_map, base, TRANSACTION_LINES_FOLDER
        )

    def _customers(self, spark: SparkSession, base: str | None) -> DataFrame:
        path = self.customers_path
        column_map = self.customer_columns
        if path is None:
            return synthetic.make_customers(spark, self.demo_customers)
        customers = self._load(
            spark, path, CUSTOMERS, column_map, base, CUSTOMER_LINES_FOLDER
        )
        if num_duplicates := count_duplicate_rows(customers, "customer_id"):
            log.warning(
                "%d repeated customer ids; their transactions count once for each",
                num_duplicates,
            )
        return customers

    def _load(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column_map: Mapping[str, str],
        base: str | None,
        lines_folder: str,
    ) -> DataFrame:
        is_csv = readers.detect_format(spark, path) == readers.CSV
        if self.multi_line or not (is_csv or self.raw_lines):
            raw_df = readers.read_any(
                spark, path, infer_types=False, multi_line=self.multi_line
            )
            return loads.load_table(raw_df, schema, column_map)
        staging_path = files.join_path(
            base or scratch_folder(spark, "lines"), lines_folder
        )
        lines = csv_lines.read_lines(spark, path)
        header_map = None if self.raw_lines else column_map
        return loads.load_lines(lines, schema, staging_path, header_map).select(
            *schema.names
        )
