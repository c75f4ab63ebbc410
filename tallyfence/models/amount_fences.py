"""Model the expected amount range and flag outliers using per-transaction fences.

Each amount is modelled as a scale factor times a draw from a shared distribution. The log scale is
the sum of the payment method, region and customer effects. The quartiles of the shared distribution
are estimated from the most recent transactions so that the fences adapt to drift.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    rint,
    when,
)
from pyspark.sql.types import DoubleType, StringType

from tallyfence.functions.cleaning import month_number
from tallyfence.functions.fences import Fences
from tallyfence.models.effects import CustomerEffects
from tallyfence.operators.joins import lookup
from tallyfence.operators.quantiles import APPROX, QUARTILE_PROBABILITIES, quartiles
from tallyfence.operators.transactions import select_finite_amounts, with_finite_amounts
from tallyfence.schemas import build_schema
from tallyfence.storage.commits import CommitFolder
from tallyfence.storage.scratch import snapshot

# Shrinkage strength: a payment method's or customer's mean gets 50% weight at this row count.
PRIOR_ROWS = 10.0
RECENT_SHARE = 1 / 3

# Limit outlier influence on the scale by clipping at about 20 times above or below the median.
_MAX_LOG_DEVIATION = 3.0

# Bin width of the log-amount histogram built in the first pass.
_BAND_WIDTH = 0.1

_MAX_PREDICTION = 1e300
_ACCURACY = 1000

_METHODS = build_schema(payment_method=StringType(), method_effect=DoubleType())


def train(transactions: DataFrame, customers: DataFrame, model_path: str) -> None:
    """Fit the model and save it as a new version under ``model_path``."""
    finite_df = select_finite_amounts(
        transactions, ["customer_id", "payment_method", "tran_date"]
    )
    log_amount = log1p(F.abs("amount"))
    month = month_number(col("tran_date"))
    band = rint(log_amount / _BAND_WIDTH) * _BAND_WIDTH
    histogram = snapshot(
        finite_df.groupBy(
            "payment_method", band.alias("band"), month.alias("month")
        ).count(),
        median_size=percentile("band", 0.5, col("count")),
        recent_month=floor(percentile("month", 1 - RECENT_SHARE, col("count"))),
    )
    median_size = histogram.metrics["median_size"] or 0.0
    recent_month = histogram.metrics["recent_month"]
    residual = _clamp(log_amount - median_size, _MAX_LOG_DEVIATION) - col(
        "method_effect"
    )

    with CommitFolder(transactions.sparkSession, model_path).commit() as commit:
        method_effects = commit.write(
            "method_effects", _estimate_method_effects(histogram.table, median_size)
        )
        train_df = _with_method_effect(finite_df, method_effects)
        residuals_df = train_df.withColumns({"residual": residual, "weight": lit(1.0)})
        effects = CustomerEffects.fit(commit, residuals_df, customers, PRIOR_ROWS)

        recent_df = (
            train_df if recent_month is None else train_df.filter(month >= recent_month)
        )
        leave_one_out_effect = when(col("evidence") > 0, effects.effect(residual, 1.0))
        scale = exp(
            col("method_effect") + leave_one_out_effect.otherwise(effects.effect())
        )
        normalised_df = effects.attach_to(recent_df).select(
            (col("amount") / scale).alias("amount")
        )
        base_quartiles = quartiles(
            normalised_df, [], rule=APPROX, accuracy=_ACCURACY
        ).first()
        commit.write_values(
            {name: base_quartiles[name] or 0.0 for name in QUARTILE_PROBABILITIES}
        )


def score(
    spark: SparkSession,
    model_path: str,
    transactions: DataFrame,
    customers: DataFrame,
    fences: Fences = Fences(),
) -> DataFrame:
    """Add the predicted amount quartiles ``q1`` and ``q3`` and an ``outlier_flag`` to each row.

    The prediction uses neither the row's amount nor its status, and is finite for unseen inputs.
    """
    model_folder = CommitFolder(spark, model_path)
    base_quartiles = model_folder.read_values()
    effects = CustomerEffects.load(model_folder, PRIOR_ROWS)
    enriched_df = effects.attach_to(with_finite_amounts(transactions), customers)
    features_df = _with_method_effect(
        enriched_df, model_folder.read_latest("method_effects", _METHODS)
    )
    scale = exp(col("method_effect") + effects.effect())
    predictions = [
        _clamp(scale * base_quartiles[name], _MAX_PREDICTION).alias(name)
        for name in QUARTILE_PROBABILITIES
    ]
    scored_df = features_df.select(*transactions.columns, *predictions)
    return scored_df.withColumn("outlier_flag", fences.flag(col("amount")))


def _estimate_method_effects(histogram_df: DataFrame, median_size: float) -> DataFrame:
    deviation = _clamp(col("band") - median_size, _MAX_LOG_DEVIATION)
    shrunk_mean = F.sum(deviation * col("count")) / (F.sum("count") + PRIOR_ROWS)
    return histogram_df.groupBy("payment_method").agg(
        shrunk_mean.alias("method_effect")
    )


def _with_method_effect(rows: DataFrame, methods: DataFrame) -> DataFrame:
    return lookup(rows, methods, ["payment_method"], null_safe=True).fillna(
        0.0, ["method_effect"]
    )


def _clamp(value: Column, limit: float) -> Column:
    return least(greatest(value, lit(-limit)), lit(limit))
