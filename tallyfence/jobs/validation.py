"""Validate a migration by running the same analysis on both ledgers or comparing their exports."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from tallyfence import schemas
from tallyfence.functions.ranks import DISCRETE
from tallyfence.jobs.outputs import FLAGGED_CSV, MONTHLY_CSV
from tallyfence.operators import reconcile
from tallyfence.operators.outliers import OutlierRule, flag_outliers
from tallyfence.operators.summaries import monthly_summary
from tallyfence.operators.transactions import clean, with_region
from tallyfence.sources import readers
from tallyfence.storage import files
from tallyfence.storage.scratch import snapshot

log = logging.getLogger(__name__)


class ValidationError(RuntimeError):
    """A run's outputs do not match the baseline."""


class ValidationResult(NamedTuple):
    """The findings of a comparison and whether the two ledgers match."""

    findings: DataFrame
    passed: bool


def validate_monthly(
    current: DataFrame,
    legacy: DataFrame,
    customers: DataFrame,
    tolerance: float = reconcile.DEFAULT_TOLERANCE,
) -> ValidationResult:
    """Compare the two ledgers' monthly summaries; pass if every region and month matches."""
    summaries = [
        monthly_summary(with_region(clean(df), customers)) for df in (current, legacy)
    ]
    return _validate_summaries(*summaries, tolerance)


def validate_flags(
    current: DataFrame,
    legacy: DataFrame,
    customers: DataFrame,
    rule: OutlierRule = OutlierRule(DISCRETE),
) -> ValidationResult:
    """Flag each ledger using its own quartiles; pass if all shared ids have the same flags.

    Flagging adds the same columns to both ledgers, so an error is raised if their input columns
    differ.
    """
    reconcile.require_same_columns(current, legacy)
    columns = ["transaction_id", "customer_id", "amount"]
    keys = [reconcile.SIDE_COLUMN, "region"]
    combined = reconcile.stack(current.select(*columns), legacy.select(*columns))
    regional = with_region(
        combined, customers, reused=[*keys, "transaction_id", "amount"]
    )
    flagged = flag_outliers(regional, keys, rule=rule)
    return _validate_flags(*reconcile.split_by_side(flagged), same_ids=False)


def validate_outputs(
    spark: SparkSession,
    output_base: str,
    baseline: str,
    tolerance: float = reconcile.DEFAULT_TOLERANCE,
) -> None:
    """Compare a run's two CSV outputs with those under ``baseline``, and raise if they differ.

    The baseline may be single files exported by another system. Both sides must have the same
    columns, the same transactions with the same flags, and monthly metrics within the tolerance.
    """

    def read_output_pair(name: str, schema: StructType) -> list[DataFrame]:
        paths = [files.join_path(base, name) for base in (output_base, baseline)]
        dfs = [
            readers.read_any(spark, path, infer_types=False, multi_line=True)
            for path in paths
        ]
        reconcile.require_same_columns(*dfs)
        return [readers.conform_to_schema(df, schema) for df in dfs]

    monthly = _validate_summaries(
        *read_output_pair(MONTHLY_CSV, schemas.MONTHLY), tolerance
    )
    flags = _validate_flags(
        *read_output_pair(FLAGGED_CSV, schemas.FLAGGED), same_ids=True
    )
    if not (monthly.passed and flags.passed):
        raise ValidationError(
            f"The outputs in {output_base} differ from those in {baseline}"
        )


def _validate_summaries(
    current: DataFrame, legacy: DataFrame, tolerance: float
) -> ValidationResult:
    comparison = snapshot(
        reconcile.compare_monthly(current, legacy, tolerance),
        current=count_if(col("current_rows") > 0),
        legacy=count_if(col("legacy_rows") > 0),
        mismatches=count_if(col("verdict") != reconcile.MATCH),
    )
    passed = not comparison.metrics["mismatches"]
    details = (
        "{current} current and {legacy} legacy summary rows, {mismatches} mismatches"
    )
    _log_result("Monthly validation", passed, details.format(**comparison.metrics))
    return ValidationResult(comparison.table, passed)


def _validate_flags(
    current: DataFrame, legacy: DataFrame, same_ids: bool
) -> ValidationResult:
    differences, totals = reconcile.compare_flags(current, legacy)
    num_unmatched = totals["only_current"] + totals["only_legacy"]
    passed = not (same_ids and num_unmatched) and differences.isEmpty()
    details = (
        "{current_rows} current and {legacy_rows} legacy rows; "
        "unmatched ids: {only_current} only current, {only_legacy} only legacy"
    )
    _log_result("Flag validation", passed, details.format(**totals))
    return ValidationResult(differences, passed)


def _log_result(title: str, passed: bool, details: str) -> None:
    if passed:
        log.info("%s passed: %s", title, details)
    else:
        log.warning("%s failed: %s", title, details)
