"""A persisted monthly summary, updated incrementally for new, late and corrected transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log10, when
from pyspark.sql.types import DoubleType, LongType, StringType

from tallyfence.incremental.ledgers import UpsertLedger
from tallyfence.operators.summaries import MONTHLY_KEYS, add_monthly_sums
from tallyfence.operators.transactions import clean, with_region
from tallyfence.schemas import build_schema

# Store each transaction's grouping keys so a correction can retract it from its original group.
_POSTINGS = build_schema(
    transaction_id=LongType(),
    region=StringType(),
    year_month=StringType(),
    amount=DoubleType(),
)
_MEASURES = build_schema(
    num_trans=LongType(),
    num_amounts=LongType(),
    total_amt=DoubleType(),
    num_negatives=LongType(),
)
_TOTALS = build_schema(
    build_schema(region=StringType(), year_month=StringType(), magnitude=LongType()),
    _MEASURES,
)


class IncrementalMonthlySummary:
    """A summary by region and month, based on the latest version of each transaction.

    A refresh adds the batch's upserted rows and subtracts the rows they replace. The rows and the
    new totals are written in one commit, so an interrupted or retried refresh never double-counts.
    It reads only those files of the initial load that contain a corrected id.

    Totals are bucketed by order of magnitude to limit floating-point error. Correcting a mistyped
    1e20 removes its subtotal without any loss of precision in the other amounts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._postings = UpsertLedger(spark, path, _POSTINGS)
        self._commits = self._postings.commits

    def create(self, transactions: DataFrame, customers: DataFrame) -> None:
        """Write the summary for the initial load, unless one already exists."""
        if self._commits.finished():
            return
        regional = with_region(clean(transactions), customers)
        with self._commits.commit() as commit:
            initial = self._postings.write_opening(commit, regional)
            commit.write("totals", _aggregate_deltas(_compute_deltas(initial, 1)))

    def refresh(self, updates: DataFrame, customers: DataFrame) -> None:
        """Upsert a batch of transactions and update the totals of the affected months."""
        regional = with_region(clean(updates), customers)
        with self._commits.commit() as commit:
            added = self._postings.write_winners(commit, regional, ids=updates)
            replaced = self._postings.replaced_by(added)
            deltas = _compute_deltas(added, 1).unionByName(
                _compute_deltas(replaced, -1)
            )
            commit.write(
                "totals", _aggregate_deltas(self._totals().unionByName(deltas))
            )

    def read(self) -> DataFrame:
        """Return the current monthly summary."""
        return add_monthly_sums(self._totals()).drop("num_amounts")

    def compact(self) -> None:
        """Rewrite the postings without superseded rows so that refreshes read fewer files."""
        self._postings.compact()

    def _totals(self) -> DataFrame:
        return self._commits.read_latest("totals", _TOTALS)


def _compute_deltas(postings: DataFrame, sign: int) -> DataFrame:
    amount = col("amount")
    return postings.select(
        *MONTHLY_KEYS,
        floor(log10(F.abs(amount)) / 2).alias("magnitude"),
        lit(sign).alias("num_trans"),
        when(amount.isNotNull(), sign).otherwise(0).alias("num_amounts"),
        (amount * sign).alias("total_amt"),
        when(amount < 0, sign).otherwise(0).alias("num_negatives"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _MEASURES.names]
    totals = deltas.groupBy(*MONTHLY_KEYS, "magnitude").agg(*sums)
    return totals.filter(col("num_trans") > 0)
