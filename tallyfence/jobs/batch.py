"""The batch job: clean, look up customers, summarise by month, flag outliers, report, export."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfence import schemas
from tallyfence.jobs import outputs, reporting
from tallyfence.jobs.inputs import Inputs
from tallyfence.jobs.loads import CUSTOMER_LINES_FOLDER, TRANSACTION_LINES_FOLDER
from tallyfence.jobs.outputs import FLAGGED_CSV, FLAGGED_PARQUET, MONTHLY_CSV
from tallyfence.jobs.parallel import run_concurrently
from tallyfence.operators import outliers, reports
from tallyfence.operators.outliers import OutlierRule
from tallyfence.operators.summaries import monthly_summary
from tallyfence.operators.transactions import (
    clean_and_enrich,
    with_finite_amounts,
    with_region,
)
from tallyfence.storage import files
from tallyfence.storage.scratch import Snapshot, held, snapshot

log = logging.getLogger(__name__)

_KEYS = ("region",)
_RowCountRecorder = Callable[[str, int], None]


@dataclass(frozen=True)
class BatchOptions:
    """Options for what a run computes, logs and writes in addition to its two CSV outputs.

    If ``gzip_flagged`` is None, the flagged CSV files are compressed when their total row count
    exceeds ``outputs.MAX_PLAIN_CSV_ROWS`` and ``single_file`` is False.

    Set ``keep_flagged`` to reuse the flagged rows that a run returns. They stay in the session's
    disk cache, which avoids recomputing the customer lookup and the flags.
    """

    rule: OutlierRule = OutlierRule()
    money_scale: int | None = None
    report_regions: Sequence[str] = schemas.REPORT_REGIONS
    log_flag_counts: bool = False
    sort_flagged: bool = True
    single_file: bool = False
    write_parquet: bool = False
    gzip_flagged: bool | None = None
    keep_flagged: bool = False


class Analysis(NamedTuple):
    """The results of the job; both snapshots are already materialised."""

    flagged: DataFrame
    monthly: Snapshot
    region_stats: Snapshot

    @property
    def num_transactions(self) -> int:
        """The total transaction count in the monthly summary."""
        return self.monthly.metrics["total"] or 0


def analyse(
    transactions: DataFrame,
    customers: DataFrame,
    options: BatchOptions = BatchOptions(),
) -> Analysis:
    """Summarise and flag the transactions, without writing any output.

    The summaries need only the region, which is far cheaper to look up than the full customer row.
    """
    ledger = with_finite_amounts(transactions.select(*schemas.TRANSACTIONS.names))
    regional = with_region(ledger, customers, reused=["region", "tran_date", "amount"])
    stats, monthly, enriched = run_concurrently(
        transactions.sparkSession,
        lambda: options.rule.fit(regional, _KEYS),
        lambda: _summarise(regional, options),
        lambda: clean_and_enrich(ledger, customers),
    )
    return Analysis(options.rule.apply(enriched, stats, _KEYS), monthly, stats)


def flag_ledger(
    transactions: DataFrame, customers: DataFrame, rule: OutlierRule = OutlierRule()
) -> tuple[DataFrame, Snapshot]:
    """Return the cleaned, enriched and flagged transactions, and the quartiles per region."""
    ledger = with_finite_amounts(transactions.select(*schemas.TRANSACTIONS.names))
    stats, enriched = run_concurrently(
        transactions.sparkSession,
        lambda: rule.fit(
            with_region(ledger, customers, reused=[*_KEYS, "amount"]), _KEYS
        ),
        lambda: clean_and_enrich(ledger, customers),
    )
    return rule.apply(enriched, stats, _KEYS), stats


def run(
    spark: SparkSession,
    inputs: Inputs,
    output_base: str,
    options: BatchOptions = BatchOptions(),
    on_written: Callable[[str], None] | None = None,
) -> Analysis:
    """Run the whole job, overwriting the outputs under ``output_base``.

    The ledger is scanned four times: twice for the quartiles (two columns only) and twice for the
    sort. All outputs, summaries and reports are then derived from the sorted rows.

    An interrupted run is safe to restart. The status file next to the outputs marks them incomplete
    until the run finishes. ``on_written`` is called with each output's path once it is written.
    """
    row_counts = {}

    def record_count(name: str, num_rows: int) -> None:
        row_counts[name] = num_rows
        log.info("Wrote %d rows to %s", num_rows, files.join_path(output_base, name))
        if on_written:
            on_written(files.join_path(output_base, name))

    try:
        _check_inputs_not_overwritten(spark, inputs, output_base)
        flagged, stats = flag_ledger(*inputs.read(spark, output_base), options.rule)
        layout = options.single_file, options.sort_flagged
        with held(
            outputs.prepare_flagged_export(flagged, stats, *layout),
            options.keep_flagged,
        ) as export_df:
            monthly = _summarise(export_df, options)
            outputs.write_status(spark, output_base, complete=False)
            run_concurrently(
                spark,
                lambda: _write_csv_outputs(
                    export_df, monthly, output_base, options, record_count
                ),
                lambda: _write_parquet_output(
                    export_df, output_base, options, record_count
                ),
                lambda: _log_reports(export_df, monthly, options),
            )
        outputs.write_status(spark, output_base, complete=True, rows=row_counts)
    except Exception:
        log.exception("The batch run failed")
        raise
    if options.keep_flagged:
        flagged = outputs.with_derived_columns(export_df)
    return Analysis(flagged, monthly, stats)


def _summarise(regional: DataFrame, options: BatchOptions) -> Snapshot:
    return snapshot(
        monthly_summary(regional, options.money_scale), total=F.sum("num_trans")
    )


def _check_inputs_not_overwritten(
    spark: SparkSession, inputs: Inputs, output_base: str
) -> None:
    staging_folders = [TRANSACTION_LINES_FOLDER, CUSTOMER_LINES_FOLDER]
    output_folders = [FLAGGED_CSV, MONTHLY_CSV, FLAGGED_PARQUET, *staging_folders]
    for path in filter(None, (inputs.transactions_path, inputs.customers_path)):
        for name in output_folders:
            if files.is_within(spark, path, files.join_path(output_base, name)):
                raise ValueError(f"The run would replace its own input {path}")


def _log_reports(flagged: DataFrame, monthly: Snapshot, options: BatchOptions) -> None:
    if not options.report_regions and not options.log_flag_counts:
        return
    totals = snapshot(outliers.flag_totals(flagged))
    if options.report_regions:
        requests = reports.build_region_requests(
            flagged.sparkSession, options.report_regions
        )
        reporting.log_flag_report(reports.flag_report(totals, requests))
        reporting.log_monthly_report(reports.monthly_report(monthly, requests))
    if options.log_flag_counts:
        reporting.log_table(
            "Rows per flag", outliers.flag_counts(totals.table), "row_no"
        )
        reporting.log_table(
            "Flags per region", outliers.flag_crosstab(totals.table), "region"
        )


def _write_csv_outputs(
    export_df: DataFrame,
    monthly: Snapshot,
    output_base: str,
    options: BatchOptions,
    record_count: _RowCountRecorder,
) -> None:
    can_split = not (options.sort_flagged or options.single_file)
    gzip = options.gzip_flagged
    if gzip is None:
        is_large = (monthly.metrics["total"] or 0) > outputs.MAX_PLAIN_CSV_ROWS
        gzip = is_large and not options.single_file
    if gzip:
        log.info("The files of %s are compressed and end in .csv.gz", FLAGGED_CSV)
    record_count(
        FLAGGED_CSV, outputs.write_flagged_csv(export_df, output_base, can_split, gzip)
    )
    record_count(
        MONTHLY_CSV,
        outputs.write_monthly(monthly.table, output_base, options.single_file),
    )


def _write_parquet_output(
    export_df: DataFrame,
    output_base: str,
    options: BatchOptions,
    record_count: _RowCountRecorder,
) -> None:
    path = files.join_path(output_base, FLAGGED_PARQUET)
    if options.write_parquet:
        record_count(
            FLAGGED_PARQUET, outputs.write_flagged_parquet(export_df, output_base)
        )
    elif files.exists(export_df.sparkSession, path):
        log.warning("%s is left from an earlier run; this run writes no Parquet", path)
