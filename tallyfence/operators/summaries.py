"""Counts and totals of transactions by region, month, payment method and status."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tallyfence.functions.cleaning import (
    equals_ignoring_case,
    month_number,
    format_month,
)
from tallyfence.schemas import REPORT_REGIONS

MONTHLY_KEYS = ("region", "year_month")


def aggregate_by_month(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and month of ``tran_date``, formatting the month once per group."""
    grouped = df.groupBy(*keys, month_number(col("tran_date")).alias("year_month"))
    return grouped.agg(*aggregates).withColumn(
        "year_month", format_month(col("year_month"))
    )


def monthly_summary(df: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Count, total and mean of the transactions, and the negative ones, per region and month.

    Rows without a date form a month of their own. Sums of doubles vary in their last digits with
    the order of the rows; a ``money_scale`` rounds each amount to that many decimals and sums
    exactly, for totals that repeat to the last bit.
    """
    return aggregate_by_month(df, ["region"], *_measures(money_scale))


def monthly_sums(df: DataFrame) -> DataFrame:
    """Compute a mergeable :func:`monthly_summary`, with ``num_amounts`` instead of the mean."""
    amount_count = count("amount").alias("num_amounts")
    return aggregate_by_month(df, ["region"], *_measures(), amount_count).drop(
        "avg_amt"
    )


def add_monthly_sums(parts: DataFrame) -> DataFrame:
    """Merge :func:`monthly_sums` results into a :func:`monthly_summary` with ``num_amounts``."""
    total = when(F.sum("num_amounts") > 0, F.sum("total_amt"))
    return parts.groupBy(*MONTHLY_KEYS).agg(
        F.sum("num_trans").alias("num_trans"),
        total.alias("total_amt"),
        try_divide(total, F.sum("num_amounts")).alias("avg_amt"),
        F.sum("num_negatives").alias("num_negatives"),
        F.sum("num_amounts").alias("num_amounts"),
    )


def monthly_order() -> list[Column]:
    """Return the sort order for monthly outputs: region, then month, with nulls first."""
    return [asc_nulls_first(key) for key in MONTHLY_KEYS]


def monthly_crosstab(
    monthly_df: DataFrame, regions: Sequence[str] = REPORT_REGIONS
) -> DataFrame:
    """Pivot monthly totals to a column per listed region (case-insensitive) plus ``other_amt``."""
    masks = {
        f"{name.lower()}_amt": equals_ignoring_case(col("region"), name)
        for name in regions
    }
    if "other_amt" in masks:
        raise ValueError(
            "A region named Other would clash with the column for all other regions"
        )
    masks["other_amt"] = ~reduce(or_, masks.values(), lit(False))
    totals = [
        F.sum(when(mask, col("total_amt"))).alias(name) for name, mask in masks.items()
    ]
    return monthly_df.groupBy("year_month").agg(*totals)


def status_breakdown(df: DataFrame) -> DataFrame:
    """Aggregate by region, payment method and status, adding each status's share of the count."""
    summary_df = df.groupBy("region", "payment_method", "status_clean").agg(
        *_measures()
    )
    total_count = F.sum("num_trans").over(
        Window.partitionBy("region", "payment_method")
    )
    return summary_df.withColumn("status_share", col("num_trans") / total_count)


def _measures(money_scale: int | None = None) -> list[Column]:
    amount = col("amount")
    summand = (
        amount if money_scale is None else amount.cast(DecimalType(38, money_scale))
    )
    total = F.sum(summand).cast("double")
    return [
        count("*").alias("num_trans"),
        total.alias("total_amt"),
        try_divide(total, count(amount)).alias("avg_amt"),
        count_if(amount < 0).alias("num_negatives"),
    ]
