"""Apply the outlier rule iteratively to detect outliers masked by more extreme ones.

Scanning the ledger on every iteration would take dozens of passes. Instead, all iterations are
simulated on each group's histogram. When a quartile or a fence falls inside a bin, the result is
only an estimate, so another pass splits the nearby bins into finer ones. The result is exact once
no ambiguous bins remain, usually after two or three passes.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfence.functions import histograms
from tallyfence.functions.cells import SUB_BINS_PER_BIN, refined_bin, initial_bin
from tallyfence.functions.cleaning import finite_or_null
from tallyfence.functions.fences import Fences
from tallyfence.operators.joins import join_group_summary
from tallyfence.schemas import build_schema
from tallyfence.storage.scratch import snapshot

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)


def trim_outliers_iteratively(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "amount",
    fences: Fences = Fences(),
) -> DataFrame:
    """Return one row per group and iteration, up to the first iteration that removes nothing."""
    values = df.select(*keys, finite_or_null(col(value_col)).alias("_value")).dropna(
        subset=["_value"]
    )
    schema = build_schema(
        values.select(*keys).schema, from_arrow_schema(histograms.OUTCOME)
    )
    factor = fences.factor
    tolerance = fences.tolerance

    def simulate_trimming(histogram: pa.Table) -> pa.Table:
        return histograms.compute_outlier_layers(histogram, factor, tolerance)

    bins = _build_histogram(values, keys, initial_bin(col("_value")))
    layers = []
    while True:
        simulated = bins.groupBy(*keys).applyInArrow(simulate_trimming, schema)
        result = snapshot(simulated, doubtful=count_if("_in_doubt"))
        layers.append(result.table.where(col("round_no").isNotNull()))
        if not result.metrics["doubtful"]:
            return reduce(DataFrame.unionByName, layers).select(
                *keys, *histograms.LAYER.names
            )
        resolved_bins = result.table.where(~col("_in_doubt")).select(*bins.columns)
        ambiguous_bins = result.table.where("_in_doubt").select(*bins.columns)
        bins = resolved_bins.unionByName(
            _refine_histogram(values, keys, ambiguous_bins)
        )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], *bin_exprs: Column
) -> DataFrame:
    agg_exprs = {
        "_low": F.min("_value"),
        "_high": F.max("_value"),
        "_weight": count("*"),
    }
    bins = values.groupBy(*keys, *bin_exprs).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return bins.select(*keys, *agg_exprs)


def _refine_histogram(
    values: DataFrame, keys: Sequence[str], bins: DataFrame
) -> DataFrame:
    """Split the given bins into sub-bins; low-count bins get one sub-bin per distinct value."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    indexed_bins = snapshot(bins.withColumn("_cell", initial_bin(low)))
    binned_values = values.withColumn("_cell", initial_bin(value))
    candidates = join_group_summary(
        binned_values, indexed_bins, [*keys, "_cell"], "inner"
    )
    sub_bin = when(
        col("_weight") > SUB_BINS_PER_BIN, refined_bin(value, low, high)
    ).otherwise(value)
    return _build_histogram(
        candidates.where(value.between(low, high)), keys, low.alias("_whole"), sub_bin
    )
