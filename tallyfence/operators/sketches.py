"""Compute approximate quantiles per group in one pass using KLL sketches.

A sketch has a fixed size regardless of the input size, so merging costs the same at every step.
Partial sketches are merged in two levels, so no single task merges all of a group's sketches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from tallyfence.functions.cleaning import finite_or_null
from tallyfence.operators.selection import COUNT_COLUMN

# A sketch of size k has a relative rank error of about 1/k (one standard deviation). The error
# bound of 1 / accuracy is therefore twelve standard deviations, and still six at MAX_ACCURACY,
# where the sketch size is capped.
MAX_ACCURACY = 10_000
_SIZE_PER_ACCURACY = 12
_MAX_SIZE = 65_535

_TASKS_PER_MERGE_BUCKET = 16
_MAX_MERGE_BUCKETS = 1024


def build_group_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str, *accuracies: int
) -> DataFrame:
    """Return one row per group with ``num_amounts`` and a sketch of finite values per accuracy."""
    value = finite_or_null(col(value_col))
    merge_bucket = (
        floor(spark_partition_id() / _TASKS_PER_MERGE_BUCKET) % _MAX_MERGE_BUCKETS
    )
    sketch_exprs = [
        kll_sketch_agg_double(value, _sketch_size(n)).alias(sketch_column_name(n))
        for n in accuracies
    ]
    grouped = df.withColumn("_bundle", merge_bucket).groupBy(*keys, "_bundle")
    return merge_group_sketches(
        grouped.agg(count(value).alias(COUNT_COLUMN), *sketch_exprs), keys, *accuracies
    )


def merge_group_sketches(
    sketch_df: DataFrame, keys: Sequence[str], *accuracies: int
) -> DataFrame:
    """Merge the sketches from :func:`build_group_sketches` by key."""
    sizes = {
        sketch_column_name(accuracy): _sketch_size(accuracy) for accuracy in accuracies
    }
    merge_exprs = [
        kll_merge_agg_double(name, size).alias(name) for name, size in sizes.items()
    ]
    return sketch_df.groupBy(*keys).agg(
        coalesce(F.sum(COUNT_COLUMN), lit(0)).alias(COUNT_COLUMN), *merge_exprs
    )


def estimate_quantile(probability: float, accuracy: int) -> Column:
    """Estimate a quantile within ``1 / accuracy`` relative rank error; null for an empty sketch."""
    non_empty_sketch = when(col(COUNT_COLUMN) > 0, col(sketch_column_name(accuracy)))
    return kll_sketch_get_quantile_double(non_empty_sketch, lit(probability))


def sketch_column_name(accuracy: int) -> str:
    """Return the name of the sketch column for the given accuracy."""
    return f"sketch_{accuracy}"


def _sketch_size(accuracy: int) -> int:
    if not 1 <= accuracy <= MAX_ACCURACY:
        raise ValueError(
            f"A sketch's accuracy must be from 1 to {MAX_ACCURACY}, but is {accuracy}"
        )
    return min(accuracy * _SIZE_PER_ACCURACY, _MAX_SIZE)
