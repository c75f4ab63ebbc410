"""Descriptive statistics for amount distributions, by group and over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    month,
    stddev_samp,
    trunc,
    when,
    year,
)

from tallyfence.functions.cleaning import month_number, format_month, year_month
from tallyfence.functions.fences import Fences
from tallyfence.functions.ranks import DEF5, DISCRETE, Quantile
from tallyfence.operators import sketches
from tallyfence.operators.joins import join_group_summary, join_summaries
from tallyfence.operators.quantiles import (
    exact_quantiles,
    named_quartiles,
    with_sketched_quartiles,
)
from tallyfence.operators.transactions import select_finite_amounts, with_finite_amounts
from tallyfence.storage.scratch import snapshot

PROFILE_PERCENTILES = (1, 5, 50, 95, 99)


def amount_profile(df: DataFrame, keys: Sequence[str], rule: str = DEF5) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact percentiles of amounts per group."""
    quantiles = {
        f"p{percent:02d}": Quantile(percent / 100, rule)
        for percent in PROFILE_PERCENTILES
    }
    grouped = with_finite_amounts(df).groupBy(*keys)
    stats_df = grouped.agg(
        count_if(col("amount").isNull()).alias("num_missing"),
        avg("amount").alias("avg_amt"),
        stddev_samp("amount").alias("std_amt"),
        F.min("amount").alias("min_amt"),
        F.max("amount").alias("max_amt"),
    )
    return join_summaries(
        stats_df, exact_quantiles(df, keys, "amount", quantiles), keys
    ).select(
        *keys,
        "num_amounts",
        "num_missing",
        "avg_amt",
        "std_amt",
        "min_amt",
        *quantiles,
        "max_amt",
    )


def box_stats(
    df: DataFrame, keys: Sequence[str], fences: Fences = Fences()
) -> DataFrame:
    """Compute box plot statistics for each group with at least one finite amount."""
    amounts_df = select_finite_amounts(df, keys)
    quantiles = {**named_quartiles(DISCRETE), "median_amt": Quantile(0.5)}
    stats = snapshot(exact_quantiles(amounts_df, keys, "amount", quantiles))
    amount = col("amount")
    is_high = fences.is_high(amount)
    is_low = fences.is_low(amount)
    inlier_amount = when(~is_high & ~is_low, amount)
    return (
        join_group_summary(amounts_df, stats, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("num_amounts"),
            F.min(inlier_amount).alias("low_whisker"),
            *[any_value(name).alias(name) for name in ("q1", "median_amt", "q3")],
            F.max(inlier_amount).alias("high_whisker"),
            count_if(is_high).alias("num_high"),
            count_if(is_low).alias("num_low"),
        )
    )


def monthly_box_stats(
    df: DataFrame, keys: Sequence[str], fences: Fences = Fences()
) -> DataFrame:
    """Compute :func:`box_stats` per group and ``year_month``; null dates get a null month."""
    with_month_df = df.withColumn("year_month", month_number(col("tran_date")))
    stats_df = box_stats(with_month_df, [*keys, "year_month"], fences)
    return stats_df.withColumn("year_month", format_month(col("year_month")))


def trailing_quartiles(
    df: DataFrame, keys: Sequence[str], months: int = 12, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quartiles over a trailing window of ``months`` calendar months.

    One window ends at each month with data. Rows are aggregated once into monthly sketches, which
    are merged per window, so longer windows add no work on the ledger. Null dates are excluded.
    """
    if months < 1:
        raise ValueError(f"Cannot sketch {months} months")
    dated_df = df.dropna(subset=["tran_date"]).withColumn(
        "month", trunc("tran_date", "month")
    )
    monthly_sketches = sketches.build_group_sketches(
        dated_df, [*keys, "month"], "amount", accuracy
    )
    month_window = Window.partitionBy(*keys).orderBy(
        12 * year("month") + month("month")
    )
    end_months = collect_list("month").over(month_window.rangeBetween(0, months - 1))
    exploded_df = monthly_sketches.withColumn("month", end_months).withColumn(
        "month", explode("month")
    )
    labelled_df = exploded_df.withColumn("year_month", year_month(col("month")))
    merged_sketches = sketches.merge_group_sketches(
        labelled_df, [*keys, "year_month"], accuracy
    )
    return with_sketched_quartiles(merged_sketches, accuracy).drop(
        sketches.sketch_column_name(accuracy)
    )
