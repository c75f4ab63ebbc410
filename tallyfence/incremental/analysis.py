"""Incrementally maintain the batch job's two outputs so that they match a full recompute."""

from pyspark.sql import DataFrame, SparkSession

from tallyfence import schemas
from tallyfence.incremental.customers import CustomerTable
from tallyfence.incremental.ledgers import UpsertLedger
from tallyfence.jobs.batch import flag_ledger
from tallyfence.jobs.parallel import run_concurrently
from tallyfence.operators.outliers import OutlierRule
from tallyfence.operators.summaries import monthly_summary
from tallyfence.storage import files
from tallyfence.storage.commits import CommitFolder
from tallyfence.storage.scratch import brief_scratch_folder


class IncrementalAnalysis:
    """A ledger and customer table, with the flagged rows and monthly summary derived from them.

    Batches may arrive out of order or more than once; after an interruption, replay the last one.
    Only incoming rows are added to the ledger. The flagged rows are fully rewritten, unsorted,
    because each includes its region's quartiles, which almost any batch changes. Both outputs are
    published in a single commit. If only the summary is needed, ``IncrementalMonthlySummary`` is
    much cheaper.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: OutlierRule = OutlierRule()
    ) -> None:
        self._spark, self._rule = spark, rule
        self._ledger = UpsertLedger(spark, files.join_path(path, "ledger"))
        self._customers = CustomerTable(spark, files.join_path(path, "customers"))
        self._results = CommitFolder(spark, files.join_path(path, "results"))

    def create(self, transactions: DataFrame, customers: DataFrame) -> None:
        """Write the initial tables and their results, unless they are already committed."""
        if not self._results.finished():
            run_concurrently(
                self._spark,
                lambda: self._ledger.create(transactions),
                lambda: self._customers.create(customers),
            )
            self._publish(transactions, customers)

    def deliver(
        self, arrivals: DataFrame | None = None, updates: DataFrame | None = None
    ) -> None:
        """Upsert transactions, customer updates or both, then refresh the results."""
        run_concurrently(
            self._spark,
            lambda: arrivals is None or self._ledger.merge(arrivals),
            lambda: updates is None or self._customers.merge(updates),
        )
        with brief_scratch_folder(self._spark, "arrivals") as scratch_dir:
            self._publish(self._ledger.read(scratch_dir), self._customers.read())

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the flagged rows and monthly summary from the latest commit."""
        latest_commit = self._results.require()
        return (
            self._results.read_from(latest_commit, "flagged", schemas.FLAGGED),
            self._results.read_from(latest_commit, "monthly", schemas.MONTHLY),
        )

    def _publish(self, transactions: DataFrame, customers: DataFrame) -> None:
        flagged, _ = flag_ledger(transactions, customers, self._rule)
        with self._results.commit() as commit:
            commit.write("monthly", monthly_summary(commit.write("flagged", flagged)))
