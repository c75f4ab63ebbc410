"""Write, read and verify the batch job's outputs under its output base path."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyfence import schemas
from tallyfence.operators.outliers import export_order
from tallyfence.operators.quantiles import with_iqr
from tallyfence.operators.summaries import MONTHLY_KEYS, monthly_order
from tallyfence.operators.transactions import clean
from tallyfence.sources import readers, writers
from tallyfence.storage import files
from tallyfence.storage.scratch import Snapshot, snapshot

# Folder names under the output base. Downstream consumers depend on them.
FLAGGED_CSV = "tx_outliers.csv"
MONTHLY_CSV = "monthly_region.csv"
FLAGGED_PARQUET = "outlib.tx_outliers"

RUN_STATUS = "_run_status.json"

# A flagged row takes about 140 bytes as plain text, more than twice its size in the sort's shuffle.
MAX_PLAIN_CSV_ROWS = 500_000

# Keep low-cardinality columns adjacent so the shuffle compresses them as one repeated sequence.
_SORTED_COLUMNS = (
    *("transaction_id", "tran_date", "customer_id", "signup_date", "amount"),
    *("q1", "q3", "region", "outlier_flag", "status", "payment_method"),
    "customer_name",
)


class IncompleteOutputError(RuntimeError):
    """The outputs under a base path do not all come from the same finished run."""


def write_monthly(
    monthly: DataFrame, output_base: str, single_file: bool = False
) -> int:
    """Write a monthly summary as CSV, sorted by region and month, and return the row count."""
    sorted_df = writers.sort_for_write(monthly, monthly_order(), single_file)
    return writers.write_csv(
        sorted_df, files.join_path(output_base, MONTHLY_CSV), split=False
    )


def prepare_flagged_export(
    flagged: DataFrame, stats: Snapshot, single_file: bool = False, sort: bool = True
) -> DataFrame:
    """Prepare flagged rows for export, in a deterministic order if ``sort`` is set.

    Derived columns are dropped before the shuffle; :func:`with_derived_columns` restores them.
    """
    tiebreakers = [
        col(name) for name in ("customer_id", "tran_date", "payment_method", "status")
    ]
    order_by = [*export_order(), *tiebreakers] if sort else []
    projected = flagged.select(*_SORTED_COLUMNS)
    return writers.sort_for_write(
        projected, order_by, single_file, stats.metrics["num_amounts"] or 0
    )


def with_derived_columns(export_df: DataFrame) -> DataFrame:
    """Restore the derived columns dropped by :func:`prepare_flagged_export`."""
    return with_iqr(clean(export_df)).select(*schemas.FLAGGED.names)


def write_flagged_csv(
    export_df: DataFrame, output_base: str, split: bool = False, gzip: bool = False
) -> int:
    """Write prepared rows as CSV and return the row count. Use ``split`` only for unsorted rows."""
    path = files.join_path(output_base, FLAGGED_CSV)
    return writers.write_csv(
        with_derived_columns(export_df), path, split=split, gzip=gzip
    )


def write_flagged_parquet(export_df: DataFrame, output_base: str) -> int:
    """Write prepared rows as Parquet and return the row count."""
    path = files.join_path(output_base, FLAGGED_PARQUET)
    return writers.write_parquet(with_derived_columns(export_df), path)


def write_status(spark: SparkSession, output_base: str, **status: object) -> None:
    """Write the run status; readers reject the outputs until it is marked ``complete``."""
    files.write_text(
        spark, files.join_path(output_base, RUN_STATUS), json.dumps(status)
    )


def read_outputs(spark: SparkSession, output_base: str) -> tuple[DataFrame, DataFrame]:
    """Read the flagged rows and the monthly summary from a finished run's CSV outputs."""
    status_path = files.join_path(output_base, RUN_STATUS)
    text = (
        files.read_text(spark, status_path) if files.exists(spark, status_path) else ""
    )
    if not json.loads(text or "{}").get("complete"):
        raise IncompleteOutputError(f"No run has finished writing to {output_base}")
    return (
        readers.read_csv_export(
            spark, files.join_path(output_base, FLAGGED_CSV), schemas.FLAGGED
        ),
        readers.read_csv_export(
            spark, files.join_path(output_base, MONTHLY_CSV), schemas.MONTHLY
        ),
    )


def verify_outputs(spark: SparkSession, output_base: str) -> DataFrame:
    """Return the monthly output with ``flagged_rows`` per group; raise if the counts differ."""
    return reconcile_row_counts(*read_outputs(spark, output_base))


def reconcile_row_counts(
    flagged: DataFrame, monthly: DataFrame, **conditions: Column
) -> DataFrame:
    """Reconcile two tables as in :func:`verify_outputs`, and count flagged rows per condition."""
    indicators = [
        condition.cast("int").alias(name) for name, condition in conditions.items()
    ]
    indicator_df = flagged.select(
        *MONTHLY_KEYS, lit(1).alias("flagged_rows"), *indicators
    )
    combined = monthly.unionByName(indicator_df, allowMissingColumns=True)
    sums = [
        F.sum(name).alias(name) for name in combined.columns if name not in MONTHLY_KEYS
    ]
    counts_match = col("num_trans").eqNullSafe(col("flagged_rows"))
    totals = snapshot(
        combined.groupBy(*MONTHLY_KEYS).agg(*sums), off=count_if(~counts_match)
    )
    if totals.metrics["off"]:
        raise IncompleteOutputError(
            f"The outputs disagree on {totals.metrics['off']} months"
        )
    return totals.table
