"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

NUM_SALT_BUCKETS = 2**12


def with_total_before(
    df: DataFrame,
    size_column: str,
    groups: Sequence[str],
    order: Sequence[str],
    num_buckets: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Add ``total_before``, the sum of ``size_column`` over the preceding rows in each group.

    Each group is salted into ``num_buckets`` buckets by a hash of the first ``order`` column. Rows
    are ordered by bucket, then by ``order``. This gives a deterministic pseudorandom order and
    limits each window partition to one bucket or one group's bucket totals. ``df`` is scanned
    twice, so it should be materialized, and its ``groups`` columns must not be null.
    """
    keys = [*groups, "_lane"]
    salted = df.withColumn("_lane", pmod(xxhash64(order[0]), lit(num_buckets)))

    def sum_preceding(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    bucket_totals = salted.groupBy(*keys).agg(F.sum(size_column).alias("_size"))
    bucket_offsets = bucket_totals.select(
        *keys, sum_preceding("_size", groups, ["_lane"]).alias("_lane_start")
    )
    with_local_totals = salted.withColumn(
        "total_before", sum_preceding(size_column, keys, order)
    )
    joined = with_local_totals.join(bucket_offsets.hint("merge"), keys)
    total = col("_lane_start") + col("total_before")
    return joined.withColumn("total_before", total).drop("_lane", "_lane_start")
