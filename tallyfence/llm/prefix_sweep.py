"""Match keys to their prefixes with a sort-merge range join. Built-in functions only.

In byte order, the keys that start with a prefix form an interval, and two such intervals are nested
or disjoint. A sweep over the sorted keys and interval endpoints therefore maintains a stack of open
prefixes: its depth is a running sum of open and close events, and each level holds the prefix most
recently opened at that depth.

The sorted key space is partitioned into ranges that are swept independently, and each prefix is
replicated to every range its interval overlaps. Neither side is broadcast. Keys are salted to
spread duplicates across ranges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    last,
    lit,
    sequence,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyfence.storage.settings import shuffle_partitions

# Sentinel bytes that never occur in UTF-8. The first terminates a key; the second, appended to a
# prefix, sorts after every key with that prefix.
_END_OF_KEY = b"\xfe"
_END_OF_PREFIX = b"\xff"

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16
_MAX_RANGES = 2**15
_BOUNDARY_BYTES = 512


def with_prefix_matches(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` array with the ``value`` of every prefix matching ``key``, longest last.

    ``prefixes`` has a unique ``prefix`` column and a ``value`` column. Keys and prefixes must be
    non-null strings. Both inputs are scanned more than once.
    """
    salt = F.hex(xxhash64(spark_partition_id(), *df.columns)).cast("binary")
    position = concat(col("key").cast("binary"), lit(_END_OF_KEY), salt)
    points = df.select(position.alias("position"), struct("*").alias("row"))
    lower_bound = col("prefix").cast("binary")
    upper_bound = concat(lower_bound, lit(_END_OF_PREFIX))
    boundaries = _sample_range_boundaries(
        points.select("position").union(prefixes.select(lower_bound))
    )

    range_ids = sequence(
        _range_index(lower_bound, boundaries), _range_index(upper_bound, boundaries)
    )
    endpoints = array(
        struct(lower_bound.alias("position"), lit(1).alias("step")),
        struct(upper_bound.alias("position"), lit(-1).alias("step")),
    )
    events = prefixes.withColumn("slab", explode(range_ids)).select(
        "slab", "value", inline(endpoints)
    )
    sweep_window = Window.partitionBy("slab").orderBy("position")
    running_window = sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    depth = coalesce(F.sum("step").over(running_window), lit(0)).cast("int")
    max_depth = (
        events.select(depth.alias("height")).agg(F.max("height")).first()[0] or 1
    )

    def get_stack_value(level: int) -> Column:
        pushed_value = when((col("step") == 1) & (col("height") == level), col("value"))
        return last(pushed_value, ignorenulls=True).over(running_window)

    points_with_range = points.withColumn(
        "slab", _range_index(col("position"), boundaries)
    )
    merged = points_with_range.unionByName(events, allowMissingColumns=True).withColumn(
        "height", depth
    )
    stack = F.slice(
        array(*map(get_stack_value, range(1, max_depth + 1))), 1, col("height")
    )
    with_stack = merged.withColumn("stack", stack)
    return with_stack.filter(col("step").isNull()).select("row.*", "stack")


def _sample_range_boundaries(positions: DataFrame) -> list[bytes]:
    """Estimate boundaries for similarly sized range partitions from a bounded sample."""
    num_ranges = min(
        _RANGES_PER_PARTITION * shuffle_partitions(positions.sparkSession), _MAX_RANGES
    )
    fraction = min(_SAMPLES_PER_RANGE * num_ranges / max(positions.count(), 1), 1.0)
    sample = positions.sample(fraction, seed=0).select(
        substring("position", 1, _BOUNDARY_BYTES)
    )
    sorted_sample = sorted(bytes(position) for (position,) in sample.collect())
    return sorted_sample[:: max(len(sorted_sample) // num_ranges, 1)] or [b""]


def _range_index(position: Column, boundaries: list[bytes]) -> Column:
    """Count the boundaries at or before ``position`` using binary search."""
    boundary_array = expr(
        "array(" + ", ".join(f"X'{boundary.hex()}'" for boundary in boundaries) + ")"
    )
    strides = lit([2**bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, count + stride - 1) <= position, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
