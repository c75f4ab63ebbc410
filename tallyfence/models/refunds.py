"""Model the refund probability of a transaction to impute Unknown statuses.

The base rate is the refund rate per (amount band, payment method) cell, smoothed towards the band's
rate, which is in turn smoothed towards the overall rate. Region and customer effects shift the
log-odds. The model is fitted with aggregations only, without iterating over the rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, exp, lit, log1p, signum, when
from pyspark.sql.types import DoubleType, LongType, StringType

from tallyfence.functions.cleaning import clean_status, finite_or_null
from tallyfence.models.effects import CustomerEffects
from tallyfence.operators.joins import lookup
from tallyfence.schemas import (
    COMPLETED,
    REFUNDED,
    UNKNOWN,
    VALID_STATUSES,
    build_schema,
)
from tallyfence.storage.commits import CommitFolder

# Smoothing strength: a band's or cell's observed rate gets 50% weight at this row count.
PRIOR_ROWS = 20.0

# Prior precision (inverse variance) of customer log-odds around the regional log-odds.
CUSTOMER_PRIOR = 3.0

_CELL_KEYS = ["band", "payment_method"]
_CELLS = build_schema(
    band=LongType(),
    payment_method=StringType(),
    cell_rows=LongType(),
    cell_refunds=DoubleType(),
)
_BANDS = build_schema(band=LongType(), band_rate=DoubleType())


def train(transactions: DataFrame, customers: DataFrame, model_path: str) -> None:
    """Fit the model on rows with a valid status and save it under ``model_path``."""
    labelled_df = transactions.filter(col("status").isin(*VALID_STATUSES)).select(
        "customer_id",
        "payment_method",
        _amount_band().alias("band"),
        (col("status") == REFUNDED).cast("double").alias("refund"),
    )
    with CommitFolder(transactions.sparkSession, model_path).commit() as commit:
        count_exprs = [
            count("*").alias("cell_rows"),
            F.sum("refund").alias("cell_refunds"),
        ]
        cells = commit.write(
            "cells", labelled_df.groupBy(*_CELL_KEYS).agg(*count_exprs)
        )
        num_refunds = F.sum("cell_refunds")
        num_rows = F.sum("cell_rows")
        overall_rate = cells.agg((num_refunds + 1) / (num_rows + 2)).first()[0] or 0.5
        commit.write_values({"overall_rate": overall_rate})
        band_rate = _smoothed_rate(num_refunds, num_rows, lit(overall_rate)).alias(
            "band_rate"
        )
        band_rates = commit.write("bands", cells.groupBy("band").agg(band_rate))

        baseline_df = _with_base_rate(labelled_df, cells, band_rates, overall_rate)
        rate = col("base_rate")
        gradients = {"residual": col("refund") - rate, "weight": rate * (1 - rate)}
        CustomerEffects.fit(
            commit, baseline_df.withColumns(gradients), customers, CUSTOMER_PRIOR
        )


def score(
    spark: SparkSession, model_path: str, transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add ``status_clean``, ``refund_probability`` and ``status_filled`` to each row.

    The probability does not depend on the row's status. Only Unknown statuses are imputed.
    """
    model_folder = CommitFolder(spark, model_path)
    effects = CustomerEffects.load(model_folder, CUSTOMER_PRIOR)
    baseline_df = _with_base_rate(
        effects.attach_to(transactions, customers).withColumn("band", _amount_band()),
        model_folder.read_latest("cells", _CELLS),
        model_folder.read_latest("bands", _BANDS),
        model_folder.read_values()["overall_rate"],
    )
    rate = col("base_rate")
    scored_df = baseline_df.select(
        *transactions.columns,
        (rate / (rate + (1 - rate) * exp(-effects.effect()))).alias(
            "refund_probability"
        ),
    )
    status = clean_status(col("status"))
    predicted_status = when(col("refund_probability") >= 0.5, REFUNDED).otherwise(
        COMPLETED
    )
    imputed_status = when(status == UNKNOWN, predicted_status).otherwise(status)
    return scored_df.withColumns(
        {"status_clean": status, "status_filled": imputed_status}
    )


def _amount_band() -> Column:
    """Bin amounts by sign and natural-log magnitude; null and non-finite values get a null band."""
    amount = finite_or_null(col("amount"))
    return signum(amount).cast("bigint") * ceil(log1p(F.abs(amount)))


def _with_base_rate(
    rows: DataFrame, cells: DataFrame, band_rates: DataFrame, overall_rate: float
) -> DataFrame:
    with_band_rate_df = lookup(rows, band_rates, ["band"], null_safe=True)
    joined_df = lookup(with_band_rate_df, cells, _CELL_KEYS, null_safe=True).fillna(
        {"band_rate": overall_rate, "cell_refunds": 0.0, "cell_rows": 0}
    )
    rate = _smoothed_rate(col("cell_refunds"), col("cell_rows"), col("band_rate"))
    return joined_df.withColumn("base_rate", rate)


def _smoothed_rate(refunds: Column, rows: Column, prior_rate: Column) -> Column:
    return (refunds + PRIOR_ROWS * prior_rate) / (rows + PRIOR_ROWS)
