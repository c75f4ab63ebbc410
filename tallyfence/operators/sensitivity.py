"""Analyse the sensitivity of outlier flags to the fence factor, quartile rule and sketch accuracy.

Each analysis computes all its variants in one aggregation and then explodes them into rows, so the
ledger is not replicated for each variant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from tallyfence.functions.fences import INTERPOLATION_TOLERANCE, Fences
from tallyfence.functions.ranks import DEF5, DISCRETE, EXACT_RULES, Quantile
from tallyfence.operators import sketches
from tallyfence.operators.joins import join_group_summary, join_summaries
from tallyfence.operators.quantiles import exact_quantiles, named_quartiles
from tallyfence.operators.transactions import select_finite_amounts
from tallyfence.storage.scratch import snapshot

SWEEP_FACTORS = (1.0, 1.5, 2.0, 3.0, 5.0)

# Recommended accuracies for very large, medium and small ledgers, respectively.
RECOMMENDED_ACCURACIES = (1000, 5000, 10_000)


def sweep_fence_factors(
    df: DataFrame, keys: Sequence[str], factors: Sequence[float] = SWEEP_FACTORS
) -> DataFrame:
    """Compute each group's fences and outlier counts for each fence factor."""
    amounts = select_finite_amounts(df, keys)

    def build_variant(fences: Fences) -> Column:
        num_low = count_if(fences.is_low(col("amount")))
        num_high = count_if(fences.is_high(col("amount")))
        return struct(
            lit(float(fences.factor)).alias("fence_factor"),
            any_value(fences.low).alias("low_fence"),
            any_value(fences.high).alias("high_fence"),
            num_low.alias("num_low"),
            num_high.alias("num_high"),
            ((num_low + num_high) / count("*")).alias("outlier_share"),
        )

    stats = exact_quantiles(amounts, keys, "amount", named_quartiles(DISCRETE))
    return _aggregate_variants(
        amounts, stats, keys, [build_variant(Fences(factor)) for factor in factors]
    )


def compare_quartile_rules(
    df: DataFrame, keys: Sequence[str], baseline: str = DEF5
) -> DataFrame:
    """Compare each group's quartiles and flags under each exact rule with the ``baseline`` rule."""
    amounts = select_finite_amounts(df, keys)

    def build_outlier_conditions(rule: str) -> tuple[Column, Column]:
        fences = Fences(
            tolerance=INTERPOLATION_TOLERANCE, q1=f"{rule}_q1", q3=f"{rule}_q3"
        )
        return fences.is_high(col("amount")), fences.is_low(col("amount"))

    is_baseline_high, is_baseline_low = build_outlier_conditions(baseline)

    def build_variant(rule: str) -> Column:
        is_high, is_low = build_outlier_conditions(rule)
        return struct(
            lit(rule).alias("quartile_rule"),
            any_value(f"{rule}_q1").alias("q1"),
            any_value(f"{rule}_q3").alias("q3"),
            count_if(is_high).alias("num_high"),
            count_if(is_low).alias("num_low"),
            count_if((is_high != is_baseline_high) | (is_low != is_baseline_low)).alias(
                "num_changed"
            ),
        )

    quantiles = {}
    for rule in EXACT_RULES:
        quantiles |= named_quartiles(rule, prefix=f"{rule}_")
    stats = exact_quantiles(amounts, keys, "amount", quantiles)
    return _aggregate_variants(
        amounts, stats, keys, [build_variant(rule) for rule in EXACT_RULES]
    )


def audit_quartile_accuracy(
    df: DataFrame,
    keys: Sequence[str],
    accuracies: Sequence[int] = RECOMMENDED_ACCURACIES,
) -> DataFrame:
    """Compare each approximate quartile with the exact value and report its rank error."""
    amounts = select_finite_amounts(df, keys)
    estimates = {
        (accuracy, quartile): sketches.estimate_quantile(quartile / 4, accuracy)
        for accuracy in accuracies
        for quartile in (1, 3)
    }

    def build_variant(accuracy: int, quartile: int) -> Column:
        estimate = col(f"q{quartile}_at_{accuracy}")
        target_rank = any_value(Quantile(quartile / 4).ranks("num_amounts")[0])
        first_rank = count_if(col("amount") < estimate) + 1
        last_rank = count_if(col("amount") <= estimate)
        return struct(
            lit(accuracy).alias("accuracy"),
            lit(quartile).alias("quartile"),
            count("*").alias("num_amounts"),
            any_value(f"q{quartile}").alias("exact_amt"),
            any_value(estimate).alias("approx_amt"),
            greatest(first_rank - target_rank, target_rank - last_rank, lit(0)).alias(
                "rank_gap"
            ),
        )

    estimate_exprs = [
        estimate.alias(f"q{quartile}_at_{accuracy}")
        for (accuracy, quartile), estimate in estimates.items()
    ]
    approx_stats = sketches.build_group_sketches(
        amounts, keys, "amount", *accuracies
    ).select(*keys, *estimate_exprs)
    exact_stats = exact_quantiles(amounts, keys, "amount", named_quartiles(DISCRETE))
    stats = join_summaries(exact_stats, approx_stats, keys)
    return _aggregate_variants(
        amounts, stats, keys, [build_variant(*params) for params in estimates]
    )


def _aggregate_variants(
    amounts: DataFrame, stats: DataFrame, keys: Sequence[str], variants: list[Column]
) -> DataFrame:
    """Return one row per group and variant (a struct of aggregates over amounts and stats)."""
    grouped = join_group_summary(amounts, snapshot(stats), keys).groupBy(*keys)
    return grouped.agg(array(*variants).alias("variants")).select(
        *keys, inline("variants")
    )
