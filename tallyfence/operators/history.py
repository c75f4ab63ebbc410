"""Point-in-time (as-of) join of incoming transactions to customer records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_trunc, struct

from tallyfence import schemas
from tallyfence.operators.transactions import with_customer_defaults


def enrich_as_of(
    arrivals: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add ``update_id`` and the customer's details as of each arrival's ``received_at``.

    Use the latest update received at or before that time, breaking ties by highest ``update_id``.
    If there is none, fall back to the initial customer record with a null ``update_id``. Arrivals
    and records are merged in time order, so each arrival matches at most one record. The merge is
    partitioned by customer and hour to reduce skew from high-volume customers, with the latest
    record carried forward from earlier hours.
    """
    record = struct("received_at", "update_id", *schemas.CUSTOMER_DETAILS.names).alias(
        "record"
    )
    versions_df = updates.unionByName(customers, allowMissingColumns=True)
    event_cols = [
        "customer_id",
        "received_at",
        date_trunc("hour", "received_at").alias("hour"),
    ]
    events_df = arrivals.select(*event_cols, struct("*").alias("row")).unionByName(
        versions_df.dropna(subset=["customer_id"]).select(*event_cols, record),
        allowMissingColumns=True,
    )

    prior_window = Window.partitionBy("customer_id").orderBy("hour")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    hourly_df = events_df.groupBy("customer_id", "hour").agg(
        F.max("record").alias("record")
    )
    hour_start_df = hourly_df.select(
        "customer_id", "hour", F.max("record").over(prior_window).alias("opening")
    )

    as_of_window = Window.partitionBy("customer_id", "hour").orderBy("received_at")
    merged_df = events_df.withColumn(
        "record", F.max("record").over(as_of_window)
    ).dropna(subset=["row"])
    joined_df = merged_df.join(hour_start_df, ["customer_id", "hour"], "left")
    effective_record = (
        coalesce("record", "opening").dropFields("received_at").alias("valid")
    )
    return with_customer_defaults(
        joined_df.select("row", effective_record).select("row.*", "valid.*")
    )
