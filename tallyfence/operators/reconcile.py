"""Reconcile the current and legacy ledgers by month, by transaction and by outlier flag.

The two sides are unioned and aggregated instead of joined. This avoids fan-out on duplicate ids,
lets null keys match each other, and partially aggregates hot keys before the shuffle.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyfence.operators.id_sets import filter_by_ids
from tallyfence.operators.summaries import MONTHLY_KEYS
from tallyfence.schemas import OUTLIER_FLAGS
from tallyfence.storage.scratch import large_snapshot

SIDES = ("current", "legacy")
SIDE_COLUMN = "_side"
MATCH = "match"
DEFAULT_TOLERANCE = 0.01

# Round differences first so floating-point error cannot push exactly one cent over the tolerance.
_DIFF_DECIMALS = 4

# Maps a column to the verdict reported when a transaction's value sets differ between the sides.
_SET_MISMATCH_VERDICTS = {
    "tran_date": "date_differs",
    "customer_id": "customer_differs",
}


class ColumnMismatchError(ValueError):
    """Raised when the tables being compared do not have the same columns."""


def require_same_columns(current: DataFrame, legacy: DataFrame) -> None:
    """Raise :class:`ColumnMismatchError` if the column names differ, ignoring order."""
    if mismatched_cols := sorted(set(current.columns) ^ set(legacy.columns)):
        raise ColumnMismatchError(
            f"Columns on one side only: {', '.join(mismatched_cols)}"
        )


def stack(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union two tables, tagging each row's source in ``SIDE_COLUMN``. Their columns must match."""
    require_same_columns(current, legacy)
    return current.withColumn(SIDE_COLUMN, lit(0)).unionByName(
        legacy.withColumn(SIDE_COLUMN, lit(1))
    )


def split_by_side(stacked_df: DataFrame) -> list[DataFrame]:
    """Split a DataFrame derived from :func:`stack` into its current and legacy rows."""
    return [
        stacked_df.filter(col(SIDE_COLUMN) == side).drop(SIDE_COLUMN)
        for side in range(len(SIDES))
    ]


def compare_monthly(
    current: DataFrame, legacy: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compare two monthly summaries and return a verdict for each region and month."""
    per_month = (
        stack(current, legacy)
        .groupBy(*MONTHLY_KEYS)
        .agg(
            *_aggregate_per_side("rows", _sum_or_zero, col("num_trans")),
            *_aggregate_per_side("amt", F.sum, col("total_amt")),
            *_aggregate_per_side("mean", F.max, col("avg_amt")),
            *_aggregate_per_side("negatives", _sum_or_zero, col("num_negatives")),
        )
    )
    verdict = (
        _row_count_verdict()
        .when(_sides_differ("negatives"), "count_differs")
        .when(
            _exceeds_tolerance("amt", tolerance)
            | _exceeds_tolerance("mean", tolerance),
            "amount_differs",
        )
        .otherwise(MATCH)
    )
    return per_month.select(
        *MONTHLY_KEYS,
        *_side_column_names("rows"),
        *_side_column_names("amt"),
        verdict.alias("verdict"),
    )


def compare_transactions(
    current: DataFrame, legacy: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the transaction ids that differ between two ledgers, with the first mismatch type.

    The min and max nearly always determine whether two sets of dates or customers are equal. Only
    ids with three or more rows per side and multiple distinct values remain unresolved and need a
    full set comparison.
    """
    columns = ["transaction_id", "amount", *_SET_MISMATCH_VERDICTS]
    stacked_df = stack(current.select(*columns), legacy.select(*columns))
    verdict = coalesce(
        "verdict", *[when(col(name), name) for name in _SET_MISMATCH_VERDICTS.values()]
    )
    is_unresolved = col("is_open")
    compared = _compare_by_min_max(stacked_df, tolerance)
    candidates = large_snapshot(
        compared.filter(verdict.isNotNull() | is_unresolved),
        open=count_if(is_unresolved),
    )
    resolved = candidates.table.filter(~is_unresolved)
    if candidates.metrics["open"]:
        unresolved = candidates.table.filter(is_unresolved).drop(
            *_SET_MISMATCH_VERDICTS.values()
        )
        differences = _set_differences(
            filter_by_ids(stacked_df, unresolved, "transaction_id")
        )
        resolved = resolved.unionByName(unresolved.join(differences, "transaction_id"))
    measure_cols = [*_side_column_names("rows"), *_side_column_names("amt")]
    results = resolved.select("transaction_id", verdict.alias("verdict"), *measure_cols)
    return results.dropna(subset=["verdict"])


def compare_flags(
    current: DataFrame, legacy: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return the (id, flag) pairs whose row counts differ between two flagged tables, plus totals.

    Only ids present on both sides are compared. The totals hold each side's row count
    (``current_rows``, ``legacy_rows``) and unmatched id count (``only_current``, ``only_legacy``).
    """
    count_exprs = [
        expr
        for flag in OUTLIER_FLAGS
        for expr in _aggregate_per_side(flag, count_if, col("outlier_flag") == flag)
    ]
    per_id = (
        stack(current, legacy)
        .groupBy("transaction_id")
        .agg(*_aggregate_per_side("rows", count, lit(1)), *count_exprs)
    )
    current_rows, legacy_rows = map(col, _side_column_names("rows"))
    has_mismatch = array_contains(array(*map(_sides_differ, OUTLIER_FLAGS)), True)
    reported_id = when(
        (current_rows > 0) & (legacy_rows > 0) & has_mismatch, col("transaction_id")
    )
    # Unreported ids are aggregated into one null-key row, so they still count towards the totals.
    metric_names = ["current_rows", "legacy_rows", "only_current", "only_legacy"]
    aggregated = per_id.groupBy(reported_id.alias("reported_id")).agg(
        *[F.sum(column).alias(column) for column in per_id.columns[1:]],
        count_if(legacy_rows == 0).alias("only_current"),
        count_if(current_rows == 0).alias("only_legacy"),
    )
    summary = large_snapshot(
        aggregated, **{name: _sum_or_zero(col(name)) for name in metric_names}
    )
    flag_structs = [
        struct(
            lit(flag).alias("outlier_flag"),
            *[col(f"{side}_{flag}").alias(f"{side}_rows") for side in SIDES],
        )
        for flag in OUTLIER_FLAGS
    ]
    differences = summary.table.dropna(subset=["reported_id"]).select(
        col("reported_id").alias("transaction_id"), inline(array(*flag_structs))
    )
    return differences.filter(_sides_differ("rows")), summary.metrics


def _compare_by_min_max(stacked_df: DataFrame, tolerance: float) -> DataFrame:
    """Compare row counts, amounts, and the min and max date and customer per transaction id."""
    min_max_exprs = [
        expr
        for column in _SET_MISMATCH_VERDICTS
        for agg_name, agg_func in (("min", F.min), ("max", F.max))
        for expr in _aggregate_per_side(f"{agg_name}_{column}", agg_func, col(column))
    ]
    per_id = stacked_df.groupBy("transaction_id").agg(
        *_aggregate_per_side("rows", count, lit(1)),
        *_aggregate_per_side("amt", F.sum, col("amount")),
        *min_max_exprs,
    )
    verdict = _row_count_verdict().when(
        _exceeds_tolerance("amt", tolerance), "amount_differs"
    )
    has_multiple_values = [
        col(f"current_min_{name}") < col(f"current_max_{name}")
        for name in _SET_MISMATCH_VERDICTS
    ]
    is_unresolved = (
        (col("current_rows") > 2) & verdict.isNull() & reduce(or_, has_multiple_values)
    )
    return per_id.select(
        "transaction_id",
        *_side_column_names("rows"),
        *_side_column_names("amt"),
        verdict.alias("verdict"),
        *[
            (_sides_differ(f"min_{column}") | _sides_differ(f"max_{column}")).alias(
                name
            )
            for column, name in _SET_MISMATCH_VERDICTS.items()
        ],
        is_unresolved.eqNullSafe(True).alias("is_open"),
    )


def _set_differences(stacked_df: DataFrame) -> DataFrame:
    """Check, per transaction id, whether any date or customer appears on only one side."""
    grouping_sets = [["transaction_id", column] for column in _SET_MISMATCH_VERDICTS]
    distinct_values = stacked_df.groupingSets(
        grouping_sets, "transaction_id", *_SET_MISMATCH_VERDICTS
    ).agg((F.min(SIDE_COLUMN) == F.max(SIDE_COLUMN)).alias("one_sided"))
    return distinct_values.groupBy("transaction_id").agg(
        *[
            bool_or(col("one_sided") & col(column).isNotNull()).alias(name)
            for column, name in _SET_MISMATCH_VERDICTS.items()
        ]
    )


def _aggregate_per_side(
    measure: str, agg_func: Callable[[Column], Column], value: Column
) -> list[Column]:
    return [
        agg_func(when(col(SIDE_COLUMN) == side, value)).alias(name)
        for side, name in enumerate(_side_column_names(measure))
    ]


def _side_column_names(measure: str) -> list[str]:
    return [f"{side}_{measure}" for side in SIDES]


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def _row_count_verdict() -> Column:
    return (
        when(col("legacy_rows") == 0, "only_current")
        .when(col("current_rows") == 0, "only_legacy")
        .when(_sides_differ("rows"), "count_differs")
    )


def _sides_differ(measure: str) -> Column:
    current, legacy = map(col, _side_column_names(measure))
    return ~current.eqNullSafe(legacy)


def _exceeds_tolerance(measure: str, tolerance: float) -> Column:
    current, legacy = map(col, _side_column_names(measure))
    abs_diff = F.round(F.abs(current - legacy), _DIFF_DECIMALS)
    return _sides_differ(measure) & coalesce(abs_diff > tolerance, lit(True))
