"""Global sorting and ranking without moving the whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyfence.storage.scratch import store


def sort_into_balanced_ranges(
    df: DataFrame, order_by: Sequence[Column], num_partitions: int | None
) -> DataFrame:
    """Sort into balanced range partitions, even when many rows share the same sort key.

    ``num_partitions=None`` uses the shuffle partition count and lets Spark coalesce small ones.
    """
    salted_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *order_by, "_origin"
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers in the given order, using a single shuffle.

    Rows are numbered within each range partition and materialised, because the range boundaries
    come from a sample. Only the row counts, one per partition, are summed in a single task.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = store(df.orderBy(*order_by).withColumns(position_cols))
    counts_df = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("last")
    joined_df = sorted_df.join(
        broadcast(counts_df.select("_range", offset.alias("_shift"))), "_range"
    )
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def first_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered in ``row_no``; each task keeps only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _top_row_per_key(df, key, [asc(column) for column in order_by])


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, treating null as lowest."""
    return _top_row_per_key(df, key, [desc_nulls_last(column) for column in order_by])


def _top_row_per_key(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Return the top-ranked row for each key.

    Spark keeps only the top row per key in each partition before shuffling, so hot keys stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
