"""Streaming queries over the incoming transaction feed.

No watermark is set: corrections can arrive months late, and late data must never be dropped.
Customers are joined per micro-batch, so a hot key is salted in the batch where the skew appears.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType

from tallyfence import schemas
from tallyfence.functions.ranks import DISCRETE
from tallyfence.operators import sketches
from tallyfence.operators.id_sets import filter_by_ids
from tallyfence.operators.outliers import OutlierRule, filter_outliers
from tallyfence.operators.quantiles import with_sketched_quartiles
from tallyfence.operators.summaries import add_monthly_sums, monthly_sums
from tallyfence.operators.transactions import (
    clean,
    clean_and_enrich,
    with_finite_amounts,
    with_region,
)
from tallyfence.storage.commits import CommitFolder
from tallyfence.storage.scratch import snapshot
from tallyfence.storage.settings import session_settings
from tallyfence.storage.sizes import fits_broadcast
from tallyfence.streaming.runtime import StreamSink, StreamSource, Transform

STREAM_ACCURACY = 1000

ENRICHED_ARRIVALS = schemas.build_schema(
    schemas.build_schema(arrival_id=LongType()), schemas.ENRICHED
)
ALERTS = schemas.build_schema(
    arrival_id=LongType(),
    transaction_id=LongType(),
    customer_id=LongType(),
    region=StringType(),
    amount=DoubleType(),
    q1=DoubleType(),
    q3=DoubleType(),
    outlier_flag=StringType(),
)

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def enrich_arrivals(
    feed: StreamSource, customers: DataFrame, destination: StreamSink
) -> StreamingQuery:
    """Clean incoming transactions, enrich them with customer details and append to the sink."""
    enrich = _build_batch_lookup(clean_and_enrich, customers)
    columns = ENRICHED_ARRIVALS.names
    return destination.append_rows(
        feed.stream(), lambda batch: enrich(batch).select(*columns)
    )


def drop_resends(feed: StreamSource, destination: StreamSink) -> StreamingQuery:
    """Deduplicate the feed, appending each transaction version once, however late it is resent.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row cannot overload a task. A version is emitted only in the first batch it appears
    in. State grows without bound, so it is stored in RocksDB rather than on the heap.
    """
    timestamped_df = with_finite_amounts(feed.stream()).withColumn(
        "batch_time", current_timestamp()
    )
    versions_df = timestamped_df.groupBy(*schemas.TRANSACTIONS.names).agg(
        F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")
    )
    new_df = versions_df.filter(col("first_seen") == col("last_seen")).select(
        *schemas.TRANSACTIONS.names
    )
    writer = (
        destination.writer(new_df)
        .outputMode("update")
        .foreachBatch(destination.append_batch)
    )
    with session_settings(feed.spark, _ROCKSDB_STATE_CONFIG):
        return writer.start()


def summarise_months(
    feed: StreamSource, customers: DataFrame, destination: StreamSink
) -> StreamingQuery:
    """Maintain a running monthly summary of the feed; state is one row per region and month."""
    add_region = _build_batch_lookup(_clean_with_region, customers)
    return destination.keep_summary(
        feed.stream(), lambda batch: monthly_sums(add_region(batch)), add_monthly_sums
    )


def track_quartiles(
    feed: StreamSource,
    customers: DataFrame,
    destination: StreamSink,
    accuracy: int = STREAM_ACCURACY,
) -> StreamingQuery:
    """Maintain approximate quartiles by region; state is one sketch per region."""
    add_region = _build_batch_lookup(_clean_with_region, customers)
    keys = ["region"]

    def build_sketches(batch: DataFrame) -> DataFrame:
        return sketches.build_group_sketches(
            add_region(batch), keys, "amount", accuracy
        )

    def merge_sketches(sketches_df: DataFrame) -> DataFrame:
        return with_sketched_quartiles(
            sketches.merge_group_sketches(sketches_df, keys, accuracy), accuracy
        )

    return destination.keep_summary(feed.stream(), build_sketches, merge_sketches)


def alert_on_outliers(
    feed: StreamSource,
    ledger: DataFrame,
    customers: DataFrame,
    destination: StreamSink,
    rule: OutlierRule = OutlierRule(DISCRETE),
) -> StreamingQuery:
    """Append an alert for each incoming transaction outside its region's outlier fences.

    The fences are fitted on the ledger and persisted on the first run, so restarts reuse them.
    """
    fence_store = CommitFolder(feed.spark, destination.folder("fences"))
    if not fence_store.finished():
        amounts_df = with_region(ledger, customers, reused=["region", "amount"])
        fence_columns = {"low_fence": rule.fences.low, "high_fence": rule.fences.high}
        with fence_store.commit() as commit:
            commit.write(
                "fences",
                rule.fit(amounts_df, ["region"]).table.withColumns(fence_columns),
            )
    stats = snapshot(fence_store.read_latest("fences", schemas.REGION_STATS))
    add_region = _build_batch_lookup(_clean_with_region, customers)

    def build_alerts(batch: DataFrame) -> DataFrame:
        return filter_outliers(rule.apply(add_region(batch), stats, ["region"])).select(
            *ALERTS.names
        )

    return destination.append_rows(feed.stream(), build_alerts)


def _clean_with_region(batch: DataFrame, customers: DataFrame) -> DataFrame:
    return with_region(clean(batch), customers)


def _build_batch_lookup(
    join_fn: Callable[..., DataFrame], customers: DataFrame
) -> Transform:
    """Build a per-batch join, prefiltering customers by join key if too large to broadcast."""
    if fits_broadcast(customers):
        return lambda batch: join_fn(batch, customers)
    return lambda batch: join_fn(
        batch, snapshot(filter_by_ids(customers, batch, "customer_id")).table
    )
