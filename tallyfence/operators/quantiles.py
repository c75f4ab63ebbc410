"""Per-group quantiles: approximate from a single-pass sketch, or exact under three definitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from tallyfence.functions.cleaning import finite_or_null
from tallyfence.functions.ranks import DISCRETE, EXACT_RULES, Quantile
from tallyfence.operators import sketches
from tallyfence.operators.joins import join_group_summary
from tallyfence.operators.selection import (
    COUNT_COLUMN,
    MAX_SORTED_ROWS,
    values_at_ranks,
)
from tallyfence.storage.scratch import snapshot

APPROX = "approx"
QUARTILE_RULES = (APPROX, *EXACT_RULES)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
DEFAULT_ACCURACY = 10_000

QUARTILE_PROBABILITIES = {"q1": 0.25, "q3": 0.75}

_SAMPLED_ROWS_PER_LARGE_GROUP = 500


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Compute one row per group with ``num_amounts`` and each named quantile, in two passes."""
    ranks, quantile_exprs = {}, []
    for name, quantile in quantiles.items():
        quantile_ranks = {
            f"_{name}_{i}": rank for i, rank in enumerate(quantile.ranks(COUNT_COLUMN))
        }
        quantile_exprs.append(
            quantile.value(
                COUNT_COLUMN, [col(column) for column in quantile_ranks]
            ).alias(name)
        )
        ranks |= quantile_ranks
    return values_at_ranks(df, keys, value_col, ranks, max_sorted_rows).select(
        *keys, COUNT_COLUMN, *quantile_exprs
    )


def quartiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "amount",
    rule: str = DISCRETE,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Return one row per group with ``num_amounts``, ``q1``, ``q3`` and ``iqr``.

    The quartiles are null for a group without finite values. ``accuracy`` applies only to the
    approximate rule, which falls back to exact quartiles above the maximum sketch accuracy.
    """
    if rule == APPROX and accuracy <= sketches.MAX_ACCURACY:
        sketch_df = sketches.build_group_sketches(df, keys, value_col, accuracy)
        return with_sketched_quartiles(sketch_df, accuracy).drop(
            sketches.sketch_column_name(accuracy)
        )
    quantiles = named_quartiles(DISCRETE if rule == APPROX else rule)
    return with_iqr(exact_quantiles(df, keys, value_col, quantiles))


def with_sketched_quartiles(sketch_df: DataFrame, accuracy: int) -> DataFrame:
    """Add ``q1``, ``q3`` and ``iqr``, estimated from the sketch column for ``accuracy``."""
    estimates = {
        name: sketches.estimate_quantile(p, accuracy)
        for name, p in QUARTILE_PROBABILITIES.items()
    }
    return with_iqr(sketch_df.withColumns(estimates))


def named_quartiles(rule: str, prefix: str = "") -> dict[str, Quantile]:
    """Return an exact rule's ``q1`` and ``q3`` definitions, for :func:`exact_quantiles`."""
    return {
        prefix + name: Quantile(p, rule) for name, p in QUARTILE_PROBABILITIES.items()
    }


def with_iqr(stats: DataFrame) -> DataFrame:
    """Add the interquartile range to rows with ``q1`` and ``q3``."""
    return stats.withColumn("iqr", col("q3") - col("q1"))


def with_group_quartiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "amount",
    rule: str = DISCRETE,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Add the exact ``q1`` and ``q3`` of each row's group, optimised for many small groups.

    Joining back a high-cardinality summary would cost a second shuffle, so groups of up to about
    ``max_sorted_rows`` rows are ranked in a window. Larger groups are aggregated separately, so
    that no task has to hold one in full. Both paths are exact, so group sizes estimated from a
    sample are enough to choose between them.
    """
    quantiles = named_quartiles(rule)
    fraction = min(_SAMPLED_ROWS_PER_LARGE_GROUP / max_sorted_rows, 1.0)
    sample = df.select(*keys).sample(fraction, seed=0)
    estimated_sizes = sample.groupBy(*keys).agg((count("*") / fraction).alias("_rows"))
    large_group_keys = snapshot(
        estimated_sizes.filter(col("_rows") > max_sorted_rows).select(*keys)
    )
    if not large_group_keys.num_rows:
        return _with_window_quantiles(df, keys, value_col, quantiles)
    small_groups_df, large_groups_df = (
        join_group_summary(df, large_group_keys, keys, how) for how in ("anti", "semi")
    )
    stats = exact_quantiles(
        large_groups_df, keys, value_col, quantiles, max_sorted_rows
    ).drop("num_amounts")
    return _with_window_quantiles(
        small_groups_df, keys, value_col, quantiles
    ).unionByName(join_group_summary(large_groups_df, snapshot(stats), keys))


def _with_window_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    value = col("_value")
    rank_window = Window.partitionBy(*keys).orderBy(value.asc_nulls_last())
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumn("_value", finite_or_null(col(value_col))).withColumns(
        {
            "_rank": row_number().over(rank_window),
            "_count": count(value).over(group_window),
        }
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(col("_rank") == rank, value)).over(group_window)

    quantile_exprs = {
        name: quantile.value(
            "_count", [value_at_rank(rank) for rank in quantile.ranks("_count")]
        )
        for name, quantile in quantiles.items()
    }
    return ranked.withColumns(quantile_exprs).drop("_value", "_rank", "_count")
