"""End-to-end tests for the batch job and its CLI."""

import gzip
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tallyfence import cli, schemas
from tallyfence.jobs import batch, control, outputs
from tallyfence.jobs.inputs import Inputs
from tallyfence.jobs.parallel import run_concurrently
from tallyfence.jobs.self_checks import SelfCheckError
from tallyfence.jobs.validation import ValidationError
from tallyfence.plans import runs
from tallyfence.sources import writers
from tallyfence.sources.readers import MissingColumnsError
from tests.support import (
    FEB,
    assert_rows_equal,
    read_csv_files,
    make_customer,
    get_parquet_codecs,
    make_transaction,
    write_parquet_file,
)

TRANSACTIONS = [make_transaction(n, 10.0 + n % 2 * 10) for n in range(8)]
TRANSACTIONS += [
    make_transaction(8, 500.0, day=FEB, status=""),
    make_transaction(9, None),
    make_transaction(10, -5.0, customer=77),
]

FLAGGED_HEADER = (
    "TransactionID,CustomerID,TranDate,Amount,PaymentMethod,Status,Status_clean,NegativeFlag,"
    "YearMonth,Name,Region,SignupDate,Q1,Q3,IQR,OutlierFlag"
)
EXPECTED_MONTHLY_CSV = [
    ("Region", "YearMonth", "NumTrans", "TotalAmt", "AvgAmt", "NumNegatives"),
    ("North", "202401", "9", "120.0", "15.0", "0"),
    ("North", "202402", "1", "500.0", "500.0", "0"),
    ("Unknown", "202401", "1", "-5.0", "-5.0", "1"),
]
NO_REPORTS = batch.BatchOptions(report_regions=())


@pytest.fixture
def inputs_of(spark, tmp_path_factory):
    def write_inputs(transactions):
        input_dir = tmp_path_factory.mktemp("inputs")
        return Inputs(
            write_parquet_file(
                input_dir / "txns.parquet", transactions, schemas.TRANSACTIONS
            ),
            write_parquet_file(
                input_dir / "customers.parquet", [make_customer(1)], schemas.CUSTOMERS
            ),
        )

    return write_inputs


def run_cli(inputs, *args):
    path_args = ["--transactions-path", inputs.transactions_path]
    cli.main([*path_args, "--customers-path", inputs.customers_path, *map(str, args)])


def test_end_to_end_run(spark, inputs_of, tmp_path, log):
    run_cli(
        inputs_of(TRANSACTIONS),
        "--output-base",
        tmp_path,
        "--single-file",
        "--write-parquet",
        "-vv",
    )
    assert read_csv_files(tmp_path / "monthly_region.csv") == [EXPECTED_MONTHLY_CSV]
    [(header, *flagged_rows)] = read_csv_files(tmp_path / "tx_outliers.csv")
    assert ",".join(header) == FLAGGED_HEADER
    assert [int(row[0]) for row in flagged_rows] == [8, 1, 3, 5, 7, 0, 2, 4, 6, 9, 10]
    expected_first_row = (
        "8,1,2024-02-20,500.0,Card,,Unknown,0,202402,Ann,North,,10.0,20.0,10.0,High"
    )
    assert ",".join(flagged_rows[0]) == expected_first_row
    parquet_df = spark.read.parquet(str(tmp_path / "outlib.tx_outliers"))
    assert parquet_df.schema.simpleString() == schemas.FLAGGED.simpleString()
    csv_flags = [(int(row[0]), row[-1]) for row in flagged_rows]
    assert_rows_equal(parquet_df.select("transaction_id", "outlier_flag"), csv_flags)
    assert all(
        f"Region report: {region}" in log.text for region in schemas.REPORT_REGIONS
    )
    assert log.text.count("No transactions") == 3
    assert (
        "outlier_flag='Normal', num_trans=9, avg_amt=15.0, total_amt=120.0" in log.text
    )
    assert "year_month='202402', total_amt=500.0" in log.text
    assert "Wrote 11 rows" in log.text and "Wrote 3 rows" in log.text


def test_falls_back_to_demo_data_without_inputs(spark, tmp_path, log):
    cli.main(["--output-base", str(tmp_path), "--region-reports", "--log-flag-counts"])
    summary = outputs.verify_outputs(spark, str(tmp_path)).collect()
    assert sum(row.num_trans for row in summary) == 600
    assert {row.region for row in summary} == set(schemas.MAIN_REGIONS)
    assert "Rows per flag" in log.text and "Flags per region" in log.text
    assert "Region report" not in log.text


def test_validates_raw_csv_line_by_line(spark, tmp_path, log):
    # The unclosed quote and the duplicate customer are synthetic test data.
    transactions_path = tmp_path / "t.csv"
    customers_path = tmp_path / "c.csv"
    output_base = tmp_path / "out"
    transactions_path.write_text(
        'Header\n1,1,2024-01-15,"5,Card,x\n2,1,2024-01-15,7.5,Card,x\n'
    )
    customers_path.write_text("Header\n1,Ann,North,\n1,Ann,South,\n")
    inputs = Inputs(str(transactions_path), str(customers_path), raw_lines=True)
    monthly_df = batch.run(spark, inputs, str(output_base), NO_REPORTS).monthly.table
    assert_rows_equal(
        monthly_df.select("region", "total_amt"), [("North", 7.5), ("South", 7.5)]
    )
    quarantined_df = spark.read.parquet(
        str(output_base / "transaction_lines" / "outcome=quarantine")
    )
    assert_rows_equal(quarantined_df.select("line_no", "fault"), [(2, "malformed")])
    assert "1 repeated customer ids" in log.text


def test_supports_per_input_column_mappings(spark, tmp_path, log):
    transactions_path = write_parquet_file(
        tmp_path / "txns.parquet", TRANSACTIONS, schemas.TRANSACTIONS
    )
    customers_path = tmp_path / "clients"
    output_base = tmp_path / "out"
    customers_path.write_text("Region,Client,Name,SignupDate\nNorth,1,Ann,\n")
    (output_base / "outlib.tx_outliers").mkdir(parents=True)
    mapping_args = ["--customer-column", "customer_id", "client"]
    run_cli(
        Inputs(transactions_path, str(customers_path)),
        *mapping_args,
        "--output-base",
        output_base,
        "--region-reports",
    )
    assert read_csv_files(output_base / "monthly_region.csv") == [EXPECTED_MONTHLY_CSV]
    assert "outlib.tx_outliers is left from an earlier run" in log.text


def test_rejects_incomplete_outputs_until_rerun(spark, inputs_of, tmp_path):
    def interrupt(_path):
        raise InterruptedError

    output_base = str(tmp_path)
    inputs = inputs_of(TRANSACTIONS)
    batch.run(spark, Inputs(), output_base, NO_REPORTS)
    with pytest.raises(InterruptedError):
        batch.run(spark, inputs, output_base, NO_REPORTS, on_written=interrupt)
    with pytest.raises(outputs.IncompleteOutputError):
        outputs.read_outputs(spark, output_base)
    batch.run(spark, inputs, output_base, NO_REPORTS)
    counts_df = outputs.verify_outputs(spark, output_base).select(
        "num_trans", "flagged_rows"
    )
    assert_rows_equal(counts_df, [(9, 9), (1, 1), (1, 1)])


def test_large_export_is_gzipped_with_identical_content(
    spark, inputs_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_PLAIN_CSV_ROWS", len(TRANSACTIONS))
    inputs = inputs_of([*TRANSACTIONS, make_transaction(11, status='"two"\nlines')])
    export_dir = tmp_path / "tx_outliers.csv"
    run_cli(inputs, "--output-base", tmp_path, "--no-gzip", "--region-reports")
    uncompressed = [path.read_bytes() for path in sorted(export_dir.glob("*.csv"))]
    batch.run(spark, inputs, str(tmp_path), NO_REPORTS)
    assert [
        gzip.decompress(path.read_bytes()) for path in sorted(export_dir.glob("part-*"))
    ] == uncompressed
    counts_df = outputs.verify_outputs(spark, str(tmp_path)).select(
        "num_trans", "flagged_rows"
    )
    assert_rows_equal(counts_df, [(10, 10), (1, 1), (1, 1)])


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_and_parquet_exports_are_sorted(
    spark, inputs_of, tmp_path, monkeypatch, single_file
):
    monkeypatch.setattr(writers, "ROWS_PER_FILE", 1)
    options = replace(NO_REPORTS, single_file=single_file, write_parquet=True)
    batch.run(spark, inputs_of(TRANSACTIONS), str(tmp_path), options)
    csv_parts = read_csv_files(tmp_path / "tx_outliers.csv")
    expected_ids = [8, 1, 3, 5, 7, 0, 2, 4, 6, 9, 10]
    assert (len(csv_parts) == 1) == single_file
    assert [int(row[0]) for _, *rows in csv_parts for row in rows] == expected_ids
    parquet_parts = map(
        pq.read_table, sorted((tmp_path / "outlib.tx_outliers").glob("*.parquet"))
    )
    assert [
        n for part in parquet_parts for n in part["transaction_id"].to_pylist()
    ] == expected_ids


def test_parquet_export_uses_zstd(spark, inputs_of, tmp_path):
    batch.run(
        spark,
        inputs_of(TRANSACTIONS),
        str(tmp_path),
        replace(NO_REPORTS, write_parquet=True),
    )
    assert get_parquet_codecs(tmp_path / "outlib.tx_outliers") == {"ZSTD"}


def test_run_scans_transactions_four_times(spark, table, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for record_batch in batches:
            rows_read.add(len(record_batch))
            yield record_batch

    transactions_df = table(TRANSACTIONS, schemas.TRANSACTIONS).mapInArrow(
        count_rows, schemas.TRANSACTIONS
    )
    customers_df = table([make_customer(1)], schemas.CUSTOMERS)
    monkeypatch.setattr(Inputs, "read", lambda *_: (transactions_df, customers_df))
    batch.run(spark, Inputs(), str(tmp_path), batch.BatchOptions(write_parquet=True))
    assert rows_read.value == 4 * len(TRANSACTIONS)


def test_baseline_result_does_not_rescan_transactions(spark, tmp_path):
    write_parquet_file(tmp_path / "txns.parquet", TRANSACTIONS, schemas.TRANSACTIONS)
    write_parquet_file(
        tmp_path / "customers.parquet", [make_customer(1)], schemas.CUSTOMERS
    )
    flagged_df = runs.batch_run_exact_baseline(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    write_parquet_file(tmp_path / "txns.parquet", [], schemas.TRANSACTIONS)
    csv_parts = read_csv_files(tmp_path / "out" / "tx_outliers.csv")
    exported_flags = [(int(row[0]), row[-1]) for _, *rows in csv_parts for row in rows]
    assert (flagged_df.columns, len(exported_flags)) == (
        schemas.FLAGGED.names,
        len(TRANSACTIONS),
    )
    assert_rows_equal(
        flagged_df.select("transaction_id", "outlier_flag"), exported_flags
    )


def test_default_run_reconciles_every_csv_line(spark, tmp_path, log):
    # The unclosed quote, the invalid amount and the malformed header are synthetic test data.
    transactions_dir = tmp_path / "t.csv"
    customers_path = tmp_path / "c.csv"
    output_base = str(tmp_path / "out")
    transactions_dir.mkdir()
    lines = [f"x,{n},1,,,2," for n in range(1000)]
    lines[9] = 'x,9,1,2024-01-15,Card,"2,extra'
    header = "Status,TransactionID,customer_id,TRANDATE,PaymentMethod,Amount,Note"
    (transactions_dir / "a").write_bytes("\r\n".join([header, *lines]).encode())
    (transactions_dir / "b").write_text("Status;Tr\nx,1,7,soon,,N/A,\nx,2,7,,,1.0E7,\n")
    customers_path.write_text(
        "CustomerID,Name,Region,SignupDate\n1,Ann,North,\n1,Ann,South,\n"
    )
    batch.run(
        spark,
        Inputs(str(transactions_dir), str(customers_path)),
        output_base,
        NO_REPORTS,
    )
    assert_rows_equal(
        control.compute_control_totals(spark, str(transactions_dir), output_base),
        [
            ("delivered", 1002, None),
            ("rejected", 1, None),
            ("accepted", 1001, 10_001_998.0),
            ("flagged_output", 2000, 10_003_996.0),
            ("monthly_output", 2000, 10_003_996.0),
        ],
    )
    for warning in (
        "1 lines were",
        "1 fields of amount",
        "1 fields of tran_date",
        "'Status;Tr'",
    ):
        assert warning in log.text
    (transactions_dir / "c").write_text(f"{header}\nx,3,7,,,5,\n")
    with pytest.raises(control.ReconciliationError, match="1 delivered lines"):
        control.compute_control_totals(spark, str(transactions_dir), output_base)
    with pytest.raises(MissingColumnsError, match="No header"):
        Inputs(str(customers_path)).read(spark)


def test_reads_multiline_fields_when_enabled(spark, tmp_path, log):
    path = tmp_path / "c.csv"
    path.write_text('CustomerID,Name,Region,SignupDate\n1,"two\nlines",North,soon\n')
    _, customers_df = Inputs(customers_path=str(path), multi_line=True).read(spark)
    assert_rows_equal(customers_df, [make_customer(1, name="two\nlines")])
    assert "1 fields of signup_date" in log.text


def test_missing_columns_fail_before_writing_output(spark, inputs_of, tmp_path, log):
    customers_path = inputs_of(TRANSACTIONS).customers_path
    with pytest.raises(MissingColumnsError, match="transaction_id"):
        batch.run(spark, Inputs(customers_path, customers_path), str(tmp_path))
    assert "The batch run failed" in log.text
    assert not list(tmp_path.iterdir())


def test_run_does_not_overwrite_its_input(spark, tmp_path):
    path = write_parquet_file(
        tmp_path / "outlib.tx_outliers" / "a.parquet",
        TRANSACTIONS,
        schemas.TRANSACTIONS,
    )
    with pytest.raises(ValueError, match="its own input"):
        batch.run(spark, Inputs(path), tmp_path.as_uri())


def test_validates_outputs_against_baseline(inputs_of, tmp_path):
    def run_batch(transactions, output_name, *args):
        run_cli(
            inputs_of(transactions),
            "--output-base",
            tmp_path / output_name,
            *args,
            "--region-reports",
        )

    run_batch(TRANSACTIONS, "baseline", "--quartile-rule", "linear")
    run_batch(
        TRANSACTIONS,
        "same",
        "--compare-with",
        tmp_path / "baseline",
        "--money-scale",
        2,
        "--unsorted",
    )
    with pytest.raises(ValidationError):
        run_batch(TRANSACTIONS[1:], "short", "--compare-with", tmp_path / "baseline")


def test_self_checks_write_no_output_and_raise_on_failure(inputs_of, tmp_path, log):
    run_cli(inputs_of(TRANSACTIONS), "--run-checks", "--output-base", tmp_path)
    assert log.text.count("passed") == 9
    assert not list(tmp_path.iterdir())
    with pytest.raises(SelfCheckError, match="unknown_status, year_month_length"):
        run_cli(inputs_of([make_transaction(1, day=None)]), "--run-checks")


def test_lists_and_runs_named_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["--list-queries"])
    assert "monthly_region: Count, total and mean" in capsys.readouterr().out
    result_path = str(tmp_path / "result")
    path_args = [
        "--data-dir",
        awkward_dir,
        "--output-base",
        str(tmp_path),
        "--result-path",
        result_path,
    ]
    cli.main(["--query", "export_monthly_single_file", *path_args])
    [(_, *records)] = read_csv_files(tmp_path / "monthly_region.csv")
    assert spark.read.parquet(result_path).count() == len(records) > 0


def test_named_query_accepts_parameters(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    path_args = ["--data-dir", awkward_dir, "--result-path", result_path]
    cli.main(["--query", "monthly_preview", "--set", "size", "3", *path_args])
    assert spark.read.parquet(result_path).count() == 3


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["--query", "monthly_region"],
        ["--query", "monthly_region", "--data-dir", "data", "--set", "size", "3"],
        ["--run-checks", "--fence-factor", "-1"],
        ["--run-checks", "--customer-column", "amount", "value"],
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "usage:" in capsys.readouterr().err
