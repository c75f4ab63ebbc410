"""Reconcile a finished run on CSV inputs: account for every input line and accepted amount."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tallyfence import schemas
from tallyfence.jobs.loads import CUSTOMER_LINES_FOLDER, TRANSACTION_LINES_FOLDER
from tallyfence.jobs.outputs import read_outputs
from tallyfence.operators.joins import lookup
from tallyfence.sources.csv_lines import ACCEPTED, OUTCOME_COLUMN, QUARANTINE
from tallyfence.storage import files
from tallyfence.storage.parquet import read_partitions
from tallyfence.storage.scratch import snapshot

# Floating-point sums vary with row order by up to this fraction of the sum of absolute amounts.
_RELATIVE_TOLERANCE = 1e-12


class ReconciliationError(RuntimeError):
    """Row counts or amounts do not reconcile between the input files and the outputs."""


def compute_control_totals(
    spark: SparkSession, transactions_path: str, output_base: str
) -> DataFrame:
    """Recompute ``num_trans`` and ``total_amt`` for each ``stage`` of the run from its files.

    Every input line must be rejected or accepted. Both outputs must contain each accepted
    transaction once per matching customer row, or once if unmatched. Otherwise, raise
    :class:`ReconciliationError`.
    """

    def read_staged(folder: str, outcome: str, schema: StructType) -> DataFrame:
        path = files.join_path(output_base, folder)
        return read_partitions(spark, path, f"{OUTCOME_COLUMN}={outcome}", schema)

    line_counts = (
        spark.read.text(transactions_path).groupBy("_metadata.file_path").count()
    )
    rejected = read_staged(TRANSACTION_LINES_FOLDER, QUARANTINE, schemas.TEXT_LINES)
    accepted = read_staged(TRANSACTION_LINES_FOLDER, ACCEPTED, schemas.TRANSACTIONS)
    customer_ids = read_staged(
        CUSTOMER_LINES_FOLDER, ACCEPTED, schemas.CUSTOMERS
    ).select("customer_id")
    flagged, monthly = read_outputs(spark, output_base)
    one = lit(1)
    amount = col("amount")
    null_amount = lit(None).cast("double")
    stages = [
        _aggregate_stage_totals(
            "delivered", line_counts, col("count") - 1, null_amount
        ),
        _aggregate_stage_totals("rejected", rejected, one, null_amount),
        _aggregate_stage_totals("accepted", accepted, one, amount),
        _aggregate_stage_totals(
            "due", lookup(accepted, customer_ids, ["customer_id"]), one, amount
        ),
        _aggregate_stage_totals("flagged_output", flagged, one, amount),
        _aggregate_stage_totals(
            "monthly_output", monthly, col("num_trans"), col("total_amt")
        ),
    ]
    totals = snapshot(reduce(DataFrame.union, stages)).table
    _reconcile_totals({row.stage: row for row in totals.fillna(0).collect()})
    return totals.filter(col("stage") != "due").drop("turnover")


def _aggregate_stage_totals(
    stage: str, df: DataFrame, count: Column, amount: Column
) -> DataFrame:
    return df.agg(
        lit(stage).alias("stage"),
        coalesce(F.sum(count), lit(0)).alias("num_trans"),
        F.sum(amount).alias("total_amt"),
        F.sum(F.abs(amount)).alias("turnover"),
    )


def _reconcile_totals(stages: dict[str, Row]) -> None:
    counts = {name: row.num_trans for name, row in stages.items()}
    expected = stages["due"]
    if num_missing := counts["delivered"] - counts["rejected"] - counts["accepted"]:
        raise ReconciliationError(
            f"{num_missing} delivered lines were neither rejected nor accepted"
        )
    for output in (stages["flagged_output"], stages["monthly_output"]):
        count_diff = output.num_trans - expected.num_trans
        amount_diff = output.total_amt - expected.total_amt
        if count_diff or abs(amount_diff) > _RELATIVE_TOLERANCE * expected.turnover:
            raise ReconciliationError(
                f"{output.stage} is off by {count_diff} rows and {amount_diff}"
            )
