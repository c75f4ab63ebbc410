"""Select the exact values at given ranks (order statistics) per group, without a full sort.

Spark's exact percentiles collect a whole group in one task. Here, the first pass counts values in
bins that are 1% wide, which map-side aggregation reduces to a small histogram. Its cumulative
counts locate the bins containing the target ranks, and a second pass sorts only those bins. A bin
that is too large for one task is split repeatedly until it fits.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tallyfence.functions.cells import refined_bin, initial_bin
from tallyfence.functions.cleaning import finite_or_null
from tallyfence.operators.joins import join_group_summary
from tallyfence.storage.scratch import snapshot, store

# Maximum number of rows from one group to sort in a single task.
MAX_SORTED_ROWS = 100_000

# Column holding each group's value count, from which the target ranks are computed.
COUNT_COLUMN = "num_amounts"


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return one row per group with ``num_amounts`` and the value at each named rank.

    Ranks are 1-based expressions over ``num_amounts``. Null, NaN and infinite values are ignored,
    and a group with no finite values gets nulls. If ``keys`` is empty, all rows form one group.
    """
    first_rank = expr("_before + 1")
    last_rank = expr("_before + _weight")
    contains_rank = {
        name: rank.between(first_rank, last_rank) for name, rank in ranks.items()
    }
    is_target_bin = reduce(or_, contains_rank.values(), col(COUNT_COLUMN) == 0)
    num_oversized_bins = expr(
        f"count_if(_entries > {max_sorted_rows} AND _low < _high)"
    )

    # Candidates are grouped into contiguous rank ranges, each identified by its starting _offset.
    value = col("_value")
    candidates = df.select(
        *keys, finite_or_null(col(value_col)).alias("_value")
    ).select(
        "*",
        value.isNotNull().cast("bigint").alias("_weight"),
        lit(0).cast("bigint").alias("_offset"),
        initial_bin(value).alias("_cell"),
    )
    group_size = F.sum("_weight").over(Window.partitionBy(*keys, "_offset"))
    bins = _ranked_bins(candidates, keys).withColumn(COUNT_COLUMN, group_size)
    while True:
        target_bins = snapshot(
            bins.filter(is_target_bin).drop("_weight"), crowded=num_oversized_bins
        )
        matched = join_group_summary(
            candidates.drop(COUNT_COLUMN),
            target_bins,
            [*keys, "_offset", "_cell"],
            "inner",
        )
        range_cols = [
            *keys,
            COUNT_COLUMN,
            col("_before").alias("_offset"),
            "_low",
            "_high",
        ]
        value_counts = matched.groupBy(*range_cols, "_value").agg(
            F.sum("_weight").alias("_weight")
        )
        if not target_bins.metrics["crowded"]:
            break
        sub_bin = refined_bin(value, col("_low"), col("_high"))
        candidates = store(
            value_counts.withColumn("_cell", sub_bin).drop("_low", "_high")
        )
        bins = _ranked_bins(candidates, [*keys, COUNT_COLUMN])

    ranked = _with_rank_offset(
        value_counts.repartition(*keys) if keys else value_counts, keys, "_value"
    )
    value_exprs = [
        F.max(when(condition, col("_value"))).alias(name)
        for name, condition in contains_rank.items()
    ]
    return ranked.groupBy(*keys).agg(
        coalesce(F.max(COUNT_COLUMN), lit(0)).alias(COUNT_COLUMN), *value_exprs
    )


def _ranked_bins(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a histogram for each rank range of candidates, with each bin's rank offset."""
    bins = candidates.groupBy(*keys, "_offset", "_cell").agg(
        F.sum("_weight").alias("_weight"),
        count("_value").alias("_entries"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    return _with_rank_offset(bins, keys, "_cell")


def _with_rank_offset(
    weighted_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``_before``, the number of the group's values that precede each row."""
    window = Window.partitionBy(*keys, "_offset").orderBy(order_col)
    cumulative_weight = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return weighted_df.withColumn(
        "_before", cumulative_weight + expr("_offset - _weight")
    )
