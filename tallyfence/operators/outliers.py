"""Flag outliers per group using the interquartile range (IQR) rule, and summarise the flags."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    when,
)

from tallyfence.functions.cleaning import finite_or_null
from tallyfence.functions.fences import (
    DEFAULT_FENCE_FACTOR,
    INTERPOLATION_TOLERANCE,
    Fences,
    validate_fence_factor,
)
from tallyfence.functions.ranks import DEF5, DISCRETE, LINEAR
from tallyfence.operators.joins import join_group_summary
from tallyfence.operators.ordering import first_rows
from tallyfence.operators.quantiles import (
    APPROX,
    DEFAULT_ACCURACY,
    QUARTILE_RULES,
    quartiles,
    with_group_quartiles,
)
from tallyfence.operators.summaries import aggregate_by_month
from tallyfence.schemas import HIGH, LOW, NORMAL, OUTLIER_FLAGS
from tallyfence.storage.scratch import Snapshot, snapshot, store


@dataclass(frozen=True)
class OutlierRule:
    """An IQR outlier rule, defined by a quartile method and a fence factor."""

    quartile_rule: str = DISCRETE
    fence_factor: float = DEFAULT_FENCE_FACTOR
    accuracy: int = DEFAULT_ACCURACY

    def __post_init__(self) -> None:
        if self.quartile_rule not in QUARTILE_RULES:
            raise ValueError(
                f"Unknown quartile rule {self.quartile_rule!r}; choose from {QUARTILE_RULES}"
            )
        if self.accuracy < 1:
            raise ValueError(f"The accuracy must be at least 1, but is {self.accuracy}")
        validate_fence_factor(self.fence_factor)

    @property
    def fences(self) -> Fences:
        """The fences, with a rounding tolerance if the quartiles are linearly interpolated."""
        tolerance = INTERPOLATION_TOLERANCE if self.quartile_rule == LINEAR else 0.0
        return Fences(self.fence_factor, tolerance)

    def fit(
        self, df: DataFrame, keys: Sequence[str], value_col: str = "amount"
    ) -> Snapshot:
        """Compute and materialise each group's quartiles, so all its rows use the same fences."""
        stats = quartiles(df, keys, value_col, self.quartile_rule, self.accuracy)
        return snapshot(stats, num_amounts=F.sum("num_amounts"))

    def apply(
        self,
        df: DataFrame,
        stats: Snapshot,
        keys: Sequence[str],
        value_col: str = "amount",
    ) -> DataFrame:
        """Add or replace ``q1``, ``q3``, ``iqr`` and ``outlier_flag`` using fitted quartiles."""
        fitted = stats.derive(stats.table.select(*keys, "q1", "q3", "iqr"))
        unflagged = df.drop("q1", "q3", "iqr", "outlier_flag")
        joined = join_group_summary(
            unflagged.withColumn(value_col, finite_or_null(col(value_col))),
            fitted,
            keys,
        )
        return joined.withColumn("outlier_flag", self.fences.flag(col(value_col)))


def flag_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "amount",
    rule: OutlierRule = OutlierRule(),
) -> DataFrame:
    """Flag each row as High, Low or Normal based on its group's quartiles.

    No row is dropped. Null keys form a group, and non-finite values are nulled and flagged Normal.
    """
    return rule.apply(df, rule.fit(df, keys, value_col), keys, value_col)


def customer_outliers(transactions: DataFrame, fences: Fences = Fences()) -> DataFrame:
    """Return the cleaned transactions whose amount is an outlier for their customer."""
    valid_df = transactions.filter(
        col("customer_id").isNotNull() & col("amount").isNotNull()
    )
    with_quartiles = with_group_quartiles(valid_df, ["customer_id"])
    return filter_outliers(
        with_quartiles.withColumn("outlier_flag", fences.flag(col("amount")))
    )


def find_flag_changes_after_append(
    existing_df: DataFrame,
    appended_df: DataFrame,
    keys: Sequence[str],
    rule: OutlierRule = OutlierRule(),
) -> DataFrame:
    """Return the existing rows whose flag changes once the quartiles include the appended rows.

    The old and new quartiles are computed in the same passes over the existing rows.
    """
    old_version, new_version = 0, 1
    existing_amounts = existing_df.select(
        *keys, "amount", explode(lit([old_version, new_version])).alias("_version")
    )
    appended_amounts = store(
        appended_df.select(*keys, "amount", lit(new_version).alias("_version"))
    )
    stats = rule.fit(
        existing_amounts.unionByName(appended_amounts), [*keys, "_version"]
    )
    stats_by_flag_col = {
        flag_col: stats.derive(stats.table.filter(col("_version") == version))
        for flag_col, version in (("old_flag", old_version), ("new_flag", new_version))
    }
    return _find_flag_differences(existing_df, keys, rule, stats_by_flag_col)


def find_approx_flag_changes(
    df: DataFrame, keys: Sequence[str], exact_rule: OutlierRule = OutlierRule(DEF5)
) -> DataFrame:
    """Return the rows whose flag under ``exact_rule`` changes with approximate quartiles."""
    rules = {
        "exact_flag": exact_rule,
        "approx_flag": replace(exact_rule, quartile_rule=APPROX),
    }
    stats_by_flag_col = {
        flag_col: rule.fit(df, keys) for flag_col, rule in rules.items()
    }
    return _find_flag_differences(df, keys, exact_rule, stats_by_flag_col)


def filter_outliers(flagged_df: DataFrame) -> DataFrame:
    """Return the rows flagged High or Low."""
    return flagged_df.filter(~_has_flag(NORMAL))


def flag_totals(flagged_df: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by region and flag, as the input to all flag reports."""
    return flagged_df.groupBy("region", "outlier_flag").agg(
        count("*").alias("num_trans"),
        count("amount").alias("num_amounts"),
        avg("amount").alias("avg_amt"),
        F.sum("amount").alias("total_amt"),
        F.min("amount").alias("min_amt"),
        F.max("amount").alias("max_amt"),
    )


def flag_counts(totals: DataFrame) -> DataFrame:
    """Roll up :func:`flag_totals` to row counts per flag, ranked by descending count."""
    counts = totals.groupBy("outlier_flag").agg(F.sum("num_trans").alias("num_trans"))
    return first_rows(
        counts, [desc("num_trans"), col("outlier_flag")], len(OUTLIER_FLAGS)
    )


def flag_crosstab(totals: DataFrame) -> DataFrame:
    """Pivot the :func:`flag_totals` row counts to one column per flag, including unused flags."""
    count_exprs = [
        F.sum(when(_has_flag(flag), col("num_trans")).otherwise(0)).alias(
            f"num_{flag.lower()}"
        )
        for flag in OUTLIER_FLAGS
    ]
    return totals.groupBy("region").agg(*count_exprs)


def export_order() -> list[Column]:
    """Return the sort order for flagged outputs: region, amount descending, transaction id."""
    return [col("region"), desc_nulls_last("amount"), col("transaction_id")]


def preview(flagged_df: DataFrame, size: int = 5) -> DataFrame:
    """Return the first rows in export order, numbered in ``row_no``, without a full sort."""
    return first_rows(flagged_df, export_order(), size)


def top_outliers(
    flagged_df: DataFrame, size: int = 10, fences: Fences = Fences()
) -> DataFrame:
    """Return each region's most extreme High and Low rows, with the fence they crossed.

    Spark applies the limit in every input partition, so few rows are shuffled for any region.
    """
    sort_key = when(_has_flag(HIGH), -col("amount")).otherwise(col("amount"))
    window = Window.partitionBy("region", "outlier_flag").orderBy(
        sort_key, "transaction_id"
    )
    crossed_fence = when(_has_flag(HIGH), fences.high).otherwise(fences.low)
    ranked = filter_outliers(flagged_df).select(
        "region",
        "outlier_flag",
        row_number().over(window).alias("row_no"),
        "transaction_id",
        "amount",
        crossed_fence.alias("fence"),
    )
    return ranked.filter(col("row_no") <= size)


def outliers_by_customer(flagged_df: DataFrame) -> DataFrame:
    """Return High and Low counts and amounts for each customer with at least one outlier."""
    per_customer = flagged_df.groupBy("customer_id", "region").agg(
        count("*").alias("num_trans"),
        count_if(_has_flag(HIGH)).alias("num_high"),
        count_if(_has_flag(LOW)).alias("num_low"),
        F.sum(_amount_if_flag(HIGH)).alias("high_amt"),
        F.sum(_amount_if_flag(LOW)).alias("low_amt"),
    )
    return per_customer.filter(col("num_high") + col("num_low") > 0)


def monthly_impact(flagged_df: DataFrame) -> DataFrame:
    """Compute each region's monthly total and mean, with and without outliers."""
    return aggregate_by_month(
        flagged_df,
        ["region"],
        count("*").alias("num_trans"),
        count_if(~_has_flag(NORMAL)).alias("num_outliers"),
        F.sum("amount").alias("total_amt"),
        avg("amount").alias("avg_amt"),
        F.sum(_amount_if_flag(NORMAL)).alias("normal_total_amt"),
        avg(_amount_if_flag(NORMAL)).alias("normal_avg_amt"),
    )


def _find_flag_differences(
    df: DataFrame,
    keys: Sequence[str],
    rule: OutlierRule,
    stats_by_flag_col: Mapping[str, Snapshot],
) -> DataFrame:
    """Return the rows that two sets of quartiles flag differently, with a column for each flag."""
    for flag_col, stats in stats_by_flag_col.items():
        flagged_df = rule.apply(df, stats, keys)
        df = flagged_df.select(*df.columns, col("outlier_flag").alias(flag_col))
    first_flag, second_flag = map(col, stats_by_flag_col)
    return df.filter(first_flag != second_flag)


def _has_flag(flag: str) -> Column:
    return col("outlier_flag") == flag


def _amount_if_flag(flag: str) -> Column:
    return when(_has_flag(flag), col("amount"))
