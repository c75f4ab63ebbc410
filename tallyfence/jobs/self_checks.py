"""Data quality checks for the batch job's results, evaluated on the user's own tables."""

import logging
from collections.abc import Callable
from operator import eq, ge

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from tallyfence import schemas
from tallyfence.functions.cleaning import is_one_of
from tallyfence.jobs.batch import BatchOptions, analyse
from tallyfence.jobs.inputs import Inputs
from tallyfence.jobs.parallel import run_concurrently

log = logging.getLogger(__name__)


class SelfCheckError(RuntimeError):
    """At least one self-check failed."""


def evaluate_self_checks(
    transactions: DataFrame,
    customers: DataFrame,
    options: BatchOptions = BatchOptions(),
) -> DataFrame:
    """Dry-run the job and return one row per check, with ``observed`` and ``passed`` columns."""
    analysis, input_count = run_concurrently(
        transactions.sparkSession,
        lambda: analyse(transactions, customers, options),
        lambda: transactions.count(),
    )
    has_valid_flag = is_one_of(col("outlier_flag"), schemas.OUTLIER_FLAGS)
    checks = [
        _build_check(
            "unknown_status", count_if(col("status_clean") == schemas.UNKNOWN), ge, 1
        ),
        _build_check("negative_rows", count_if(col("negative_flag") == 1), ge, 0),
        _build_check(
            "year_month_length", F.min(length("year_month")), eq, len("yyyyMM")
        ),
        _build_column_check(
            "customer_columns", analysis.flagged, schemas.CUSTOMER_DETAILS.names
        ),
        _build_check("monthly_rows", lit(analysis.monthly.num_rows), ge, 1),
        _build_column_check(
            "stats_columns", analysis.region_stats.table, ["region", "q1", "q3", "iqr"]
        ),
        _build_check("flagged_rows", count("outlier_flag"), eq, input_count),
        _build_check("invalid_flags", count_if(~has_valid_flag), eq, 0),
        _build_check("monthly_total", lit(analysis.num_transactions), eq, input_count),
    ]
    return analysis.flagged.agg(array(*checks).alias("checks")).select(inline("checks"))


def run(
    spark: SparkSession, inputs: Inputs, options: BatchOptions = BatchOptions()
) -> None:
    """Log the result of every check, then raise if any failed. No output is written."""
    results = evaluate_self_checks(*inputs.read(spark), options).collect()
    for name, observed, passed in results:
        log.info(
            "Check %s %s: observed %s", name, "passed" if passed else "FAILED", observed
        )
    if failed := [row["check_name"] for row in results if not row["passed"]]:
        raise SelfCheckError(f"Failed checks: {', '.join(failed)}")


def _build_check(
    name: str, observed: Column, compare: Callable[[Column, int], Column], expected: int
) -> Column:
    return struct(
        lit(name).alias("check_name"),
        observed.cast("bigint").alias("observed"),
        coalesce(compare(observed, expected), lit(False)).alias("passed"),
    )


def _build_column_check(name: str, df: DataFrame, columns: list[str]) -> Column:
    return _build_check(
        name, lit(len(set(columns) & set(df.columns))), eq, len(columns)
    )
