"""The persisted customer table and the impact of customer updates on historical months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tallyfence import schemas
from tallyfence.functions.cleaning import null_to_unknown
from tallyfence.operators.id_sets import count_duplicate_rows
from tallyfence.operators.joins import join_group_summary
from tallyfence.operators.ordering import last_per_key
from tallyfence.operators.summaries import aggregate_by_month
from tallyfence.storage.commits import CommitFolder
from tallyfence.storage.scratch import snapshot
from tallyfence.storage.sizes import fits_broadcast

KEY = "customer_id"
UPDATE_ORDER = ("received_at", "update_id")


class DuplicateCustomerError(ValueError):
    """Raised for a duplicate customer id, which would fan out transactions in the lookup join."""


class CustomerTable:
    """A persisted lookup table with one row per customer.

    Every job reads this table, so each merge writes a full new version to keep reads a plain scan.
    Batches may arrive out of order or more than once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._commits = CommitFolder(spark, path)

    def create(self, customers: DataFrame) -> None:
        """Write the initial version, unless the table already exists."""
        if not self._commits.finished():
            self._publish(customers.select(*schemas.CUSTOMERS.names))

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates that are newer than each customer's stored record."""
        self._commits.require()
        self._publish(apply_updates(self._stored(), updates))

    def read(self) -> DataFrame:
        """Return the customers, each with the ``update_id`` of its latest update, if any."""
        return self._stored().select(*schemas.CUSTOMERS.names, "update_id")

    def _stored(self) -> DataFrame:
        return self._commits.read_latest("customers", schemas.CUSTOMER_UPDATES)

    def _publish(self, customers: DataFrame) -> None:
        with self._commits.commit() as commit:
            written = commit.write("customers", customers.to(schemas.CUSTOMER_UPDATES))
            if num_duplicates := count_duplicate_rows(written, KEY):
                raise DuplicateCustomerError(
                    f"{num_duplicates} rows repeat the id of another customer"
                )


def apply_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each customer's latest update, including its null values.

    Customers without updates are unchanged, and are not shuffled if the updated ids are small
    enough to broadcast.
    """

    def upsert(df: DataFrame) -> DataFrame:
        return last_per_key(
            df.unionByName(updates, allowMissingColumns=True), KEY, UPDATE_ORDER
        )

    ids = updates.select(KEY)
    if not fits_broadcast(ids):
        return upsert(customers)
    unmatched, matched = (
        customers.join(broadcast(ids), KEY, how) for how in ("anti", "semi")
    )
    return unmatched.unionByName(upsert(matched), allowMissingColumns=True)


def summarise_region_changes(
    cleaned: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the monthly count and amount of transactions that the updates move between regions."""
    latest_updates = last_per_key(updates, KEY, UPDATE_ORDER)
    old_regions = customers.select(KEY, col("region").alias("old_region"))
    regions = latest_updates.join(old_regions, KEY, "left").select(
        KEY,
        null_to_unknown(col("old_region")).alias("old_region"),
        null_to_unknown(col("region")).alias("new_region"),
    )
    region_changes = snapshot(regions.filter(col("old_region") != col("new_region")))
    affected_rows = join_group_summary(
        cleaned.dropna(subset=[KEY]), region_changes, [KEY], "inner"
    )
    aggregates = [count("*").alias("num_trans"), F.sum("amount").alias("total_amt")]
    summary = aggregate_by_month(
        affected_rows, ["old_region", "new_region"], *aggregates
    )
    return summary.select(
        "year_month", "old_region", "new_region", "num_trans", "total_amt"
    )
