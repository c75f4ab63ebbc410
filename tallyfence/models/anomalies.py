"""Rank customers by a multivariate anomaly score over amounts, refunds and payment methods.

Customer features are expressed as deviations from the regional mean and shrunk towards zero for
customers with few transactions. The score is the Mahalanobis distance of these deviations, so
correlated features are not double-counted and rare combinations of typical values score highly.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    log1p,
    sqrt,
    stddev_samp,
    when,
)

from tallyfence.functions.cleaning import is_one_of
from tallyfence.operators.joins import join_group_summary
from tallyfence.operators.ordering import with_row_numbers
from tallyfence.operators.transactions import clean, with_region
from tallyfence.schemas import PAYMENT_METHODS, REFUNDED, UNKNOWN
from tallyfence.storage.scratch import snapshot, store

# Shrinkage strength: features get 50% weight at these counts (rows per customer, customers per region).
PRIOR_ROWS = 10.0
PRIOR_CUSTOMERS = 5.0

# Added to the correlation matrix diagonal so nearly collinear features cannot inflate the distance.
_RIDGE = 0.05

# Standard deviation floor: one transaction shifts a share's z-score by at most 3, even for rare features.
_MIN_SPREAD = 1 / (1 + PRIOR_ROWS) / 3


def score_customers(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per customer id with transactions, ranked by descending anomaly score.

    Ids missing from ``customers`` are included. ``main_reason`` gives the feature with the largest
    absolute z-score and its direction.
    """
    features = _feature_aggregations()
    customer_features_df = (
        clean(transactions.dropna(subset=["customer_id"]))
        .groupBy("customer_id")
        .agg(
            count("*").alias("num_trans"),
            avg("amount").alias("avg_amt"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    profiles_df = store(with_region(customer_features_df, customers))
    deviations_df = _with_deviations(profiles_df, list(features))
    stddevs, whitening_matrix = _fit_whitening(
        deviations_df, [f"{name}_deviation" for name in features]
    )

    z_scores = {
        f"{name}_z": col(f"{name}_deviation") / std
        for name, std in zip(features, stddevs)
    }
    components = {
        f"component_{i}": sum(
            col(z) * weight for z, weight in zip(z_scores, weights) if weight
        )
        for i, weights in enumerate(whitening_matrix)
    }
    distance = sqrt(sum(col(name) * col(name) for name in components))
    whitened_df = deviations_df.withColumns(z_scores).withColumns(components)
    scored_df = whitened_df.select(
        "customer_id",
        "region",
        "num_trans",
        "avg_amt",
        "refund_share",
        F.round(distance, 6).alias("anomaly_score"),
        array(*z_scores).alias("z_scores"),
    )
    order_by = [desc("anomaly_score"), col("customer_id")]
    explained_df = scored_df.withColumn(
        "main_reason", _main_reason(list(features))
    ).drop("z_scores")
    return with_row_numbers(explained_df, order_by, "anomaly_rank")


def _feature_aggregations() -> dict[str, Column]:
    log_amount = log1p(F.abs("amount"))
    indicators = {
        "negative_share": col("negative_flag"),
        "refund_share": col("status_clean") == REFUNDED,
        "unknown_status_share": col("status_clean") == UNKNOWN,
    }
    for method in PAYMENT_METHODS:
        indicators[f"{method.lower()}_share"] = is_one_of(
            col("payment_method"), (method,)
        )
    return {
        "amount_level": avg(log_amount),
        "amount_spread": stddev_samp(log_amount),
        **{
            name: avg(indicator.cast("double"))
            for name, indicator in indicators.items()
        },
    }


def _with_deviations(profiles_df: DataFrame, feature_names: list[str]) -> DataFrame:
    """Add each feature's shrunk deviation from the regional mean, or zero if the feature is null."""
    weight = col("num_trans") / (col("num_trans") + PRIOR_ROWS)
    sum_exprs, global_means = [], {}
    for name in feature_names:
        sum_exprs.append(F.sum(weight * col(name)).alias(f"{name}_sum"))
        sum_exprs.append(
            F.sum(when(col(name).isNotNull(), weight)).alias(f"{name}_trust")
        )
        global_means[name] = F.sum(f"{name}_sum") / F.sum(f"{name}_trust")
    region_stats = snapshot(
        profiles_df.groupBy("region").agg(*sum_exprs), **global_means
    )

    def regional_mean(name: str) -> Column:
        pooled_sum = col(f"{name}_sum") + PRIOR_CUSTOMERS * (
            region_stats.metrics[name] or 0.0
        )
        return (pooled_sum / (col(f"{name}_trust") + PRIOR_CUSTOMERS)).alias(
            f"{name}_norm"
        )

    def shrunk_deviation(name: str) -> Column:
        return coalesce(weight * (col(name) - col(f"{name}_norm")), lit(0.0))

    region_means = region_stats.derive(
        region_stats.table.select("region", *map(regional_mean, feature_names))
    )
    joined_df = join_group_summary(profiles_df, region_means, ["region"])
    return joined_df.withColumns(
        {f"{name}_deviation": shrunk_deviation(name) for name in feature_names}
    )


def _fit_whitening(
    df: DataFrame, columns: list[str]
) -> tuple[list[float], list[list[float]]]:
    """Return standard deviations about zero and a whitening matrix for the standardised columns."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    mean_products = df.agg(
        *[avg(col(columns[i]) * col(columns[j])) for i, j in pairs]
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), mean_product in zip(pairs, mean_products):
        moments[i, j] = moments[j, i] = mean_product or 0.0
    stddevs = np.maximum(np.sqrt(np.diag(moments)), _MIN_SPREAD)
    correlation = moments / np.outer(stddevs, stddevs)
    np.fill_diagonal(correlation, 1 + _RIDGE)
    return stddevs.tolist(), np.linalg.inv(np.linalg.cholesky(correlation)).tolist()


def _main_reason(feature_names: list[str]) -> Column:
    min_z = array_min("z_scores")
    max_z = array_max("z_scores")

    def get_feature_name(z_score: Column) -> Column:
        return lit(feature_names)[array_position("z_scores", z_score) - 1]

    return when(-min_z > max_z, concat(lit("low "), get_feature_name(min_z))).otherwise(
        concat(lit("high "), get_feature_name(max_z))
    )
