"""Tests that retrying partially completed tasks does not affect results, files or counts."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyfence.jobs import batch, loads, outputs
from tallyfence.operators.outliers import OutlierRule
from tallyfence.plans import sql
from tallyfence.plans.tables import load_ledger_and_customers, load
from tallyfence.storage.scratch import snapshot
from tests.support import assert_rows_equal, read_csv_files, connect_duckdb


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This failure is made up for the test")

    return df.mapInArrow(fail_once, df.schema)


@pytest.fixture
def expected(awkward_dir):
    with connect_duckdb(awkward_dir) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def test_retries_do_not_inflate_snapshot_metrics(spark):
    result = snapshot(
        fail_first_task_attempt(spark.range(100, numPartitions=2)), total=F.sum("id")
    )
    assert (result.table.count(), result.num_rows, result.metrics["total"]) == (
        100,
        100,
        4950,
    )


def test_analysis_and_export_are_complete_after_retries(
    spark, awkward_dir, expected, tmp_path, either_join
):
    ledger_df, customers_df = load_ledger_and_customers(spark, awkward_dir)
    analysis = batch.analyse(
        fail_first_task_attempt(ledger_df),
        customers_df,
        batch.BatchOptions(OutlierRule("def5")),
    )
    expected_rows = expected(sql.flagged(sql.ENRICHED, "def5"))
    export_df = outputs.prepare_flagged_export(analysis.flagged, analysis.region_stats)
    assert outputs.write_flagged_csv(export_df, str(tmp_path)) == len(expected_rows)
    assert analysis.num_transactions == len(expected_rows)
    records = [
        record
        for _, *file_records in read_csv_files(tmp_path / outputs.FLAGGED_CSV)
        for record in file_records
    ]
    flags = [(int(record[0]), record[-1]) for record in records]
    assert_rows_equal(flags, [(row[0], row[-1]) for row in expected_rows])


def test_retries_do_not_duplicate_loaded_or_rejected_lines(
    spark, awkward_dir, expected, tmp_path, log
):
    lines_df = fail_first_task_attempt(load(spark, awkward_dir, "txn_csv_lines"))
    accepted_rows = expected(sql.ACCEPTED_TRANSACTION_LINES)
    assert_rows_equal(loads.load_transactions(lines_df, str(tmp_path)), accepted_rows)
    num_rejected = len(expected(sql.PARSED_TRANSACTION_LINES)) - len(accepted_rows)
    assert log.messages[0].startswith(f"{num_rejected} lines were rejected")
