"""Log computed summaries, fetching them one partition at a time."""

import logging
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row

log = logging.getLogger(__name__)


def log_flag_report(report: DataFrame) -> None:
    """Log each requested region's metrics in flag order, or that it has no transactions."""
    for region, rows in _group_by_requested_region(report, "outlier_flag"):
        log.info("Region report: %s", region)
        for row in rows:
            log.info(
                "  %s", _format_row(row) if row["num_trans"] else "No transactions"
            )


def log_monthly_report(report: DataFrame) -> None:
    """Log each requested region's totals in month order."""
    for region, rows in _group_by_requested_region(report, "year_month", "region"):
        log.info("Monthly totals: %s", region)
        for row in rows:
            log.info("  %s", _format_row(row))


def log_table(title: str, df: DataFrame, *order_by: str) -> None:
    """Log a summary row by row."""
    log.info("%s:", title)
    for row in df.orderBy(*order_by).toLocalIterator():
        log.info("  %s", _format_row(row))


def _group_by_requested_region(
    report: DataFrame, *order_by: str
) -> Iterator[tuple[str, Iterator[Row]]]:
    rows = report.orderBy("requested_region", *order_by).toLocalIterator()
    return groupby(rows, key=lambda row: row["requested_region"])


def _format_row(row: Row) -> str:
    fields = row.asDict().items()
    return ", ".join(
        f"{name}={value!r}" for name, value in fields if name != "requested_region"
    )
