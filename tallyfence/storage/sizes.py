"""Estimate a table's in-memory size and decide whether it can be broadcast.

Sizes are computed from the row data. File size is unreliable because repeated strings can compress
by a factor of several hundred.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from tallyfence.storage.settings import broadcast_threshold, min_heap_bytes

MAX_BROADCAST_BYTES = 512 * 1024**2
MAX_BROADCAST_HEAP_SHARE = 1 / 16

# Join hash table overhead, excluding string data: per row (slot and header) and per field.
_ROW_BYTES = 48
_FIELD_BYTES = 8


def memory_bytes(table: DataFrame) -> Column:
    """Return an aggregate that estimates the table's uncompressed size in a join hash table."""
    string_lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in table.schema
        if not isinstance(field.dataType, (NumericType, BooleanType, DatetimeType))
    ]
    fixed_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(table.columns)).cast("bigint")
    return coalesce(F.sum(sum(string_lengths, fixed_bytes)), lit(0))


def measure_memory_bytes(table: DataFrame) -> int:
    """Compute :func:`memory_bytes` for a table in a single scan."""
    return table.agg(memory_bytes(table)).collect()[0][0]


def broadcast_budget(spark: SparkSession) -> int:
    """Return the broadcast :func:`memory_bytes` limit: a capped fraction of the smallest heap."""
    return min(
        int(min_heap_bytes(spark) * MAX_BROADCAST_HEAP_SHARE), MAX_BROADCAST_BYTES
    )


def may_broadcast(spark: SparkSession, num_bytes: int) -> bool:
    """Return whether ``num_bytes`` fits the budget; a negative threshold disables broadcasting."""
    return broadcast_threshold(spark) >= 0 and num_bytes <= broadcast_budget(spark)


def fits_broadcast(table: DataFrame) -> bool:
    """Measure the table and return whether its size passes :func:`may_broadcast`."""
    return may_broadcast(table.sparkSession, measure_memory_bytes(table))
