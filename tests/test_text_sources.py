"""Delivered CSV lines and legacy extracts. All broken text here is made up for the tests."""

import csv
import io
from datetime import date

import pytest

from tallyfence.jobs import loads
from tallyfence.schemas import CUSTOMERS, LEGACY_EXTRACT, TEXT_LINES, TRANSACTIONS
from tallyfence.sources import csv_lines, legacy, readers
from tallyfence.storage.settings import session_settings
from tests.awkward_tables import TEXTS
from tests.support import JAN, assert_rows_equal


@pytest.fixture
def lines(table):
    """Return a factory for a DataFrame of one file's numbered lines, with a header prepended."""

    def build_lines(*texts, name="a.csv"):
        return table(
            [(name, n, text) for n, text in enumerate(["Header", *texts], 1)],
            TEXT_LINES,
        )

    return build_lines


def format_csv_record(*fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_python_csv_writer_output_round_trips(lines, quoting):
    texts = [*TEXTS, '",' * 20_000]
    rows = [(n, text, texts[n - 1], None) for n, text in enumerate(texts)]
    lines_df = lines(*[format_csv_record(*row, quoting=quoting) for row in rows])
    accepted_df = csv_lines.accepted_rows(csv_lines.parse_lines(lines_df, CUSTOMERS))
    expected = [(n, name or None, region or None, None) for n, name, region, _ in rows]
    assert_rows_equal(accepted_df.select(*CUSTOMERS.names), expected)


def test_every_line_is_loaded_or_quarantined(spark, lines, tmp_path, log):
    valid_lines = [
        "1,-2,2024-01-15T09:00,-3.50,Card,Completed",
        '"2", 7,2023-02-29,1e3,"",x',
    ]
    malformed_lines = [
        "",
        "1,2,3,4,5",
        "1,2,3,4,5,6,7",
        '1,2,3,4,5,"6',
        '1,2,3,4,5,6"',
        "1;2;3;4;5;6",
    ]
    invalid_id_lines = [",2,3,4,5,6", "1.0,2,3,4,5,6", "9" * 19 + ",2,3,4,5,6"]
    loaded_df = loads.load_transactions(
        lines(*valid_lines, *malformed_lines, *invalid_id_lines), str(tmp_path)
    )
    assert_rows_equal(
        loaded_df,
        [
            ("a.csv", 2, 1, -2, JAN, -3.5, "Card", "Completed"),
            ("a.csv", 3, 2, None, None, None, None, "x"),
        ],
    )
    errors = [(text, "malformed") for text in malformed_lines]
    errors += [(text, "bad_transaction_id") for text in invalid_id_lines]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "transaction_lines" / "outcome=quarantine")
    )
    expected = [("a.csv", n, *error) for n, error in enumerate(errors, 4)]
    assert_rows_equal(quarantined_df.select(*TEXT_LINES.names, "fault"), expected)
    assert "9 lines were rejected" in log.text


def test_reports_multiple_parse_errors_per_line(lines):
    lines_df = lines("1,,,,,", ',"x""y",2024-13-01,"8,25",,', "")
    assert_rows_equal(
        csv_lines.list_parse_errors(lines_df, TRANSACTIONS).drop("file_name"),
        [
            (3, "bad_transaction_id", ""),
            (3, "bad_customer_id", 'x"y'),
            (3, "bad_date", "2024-13-01"),
            (3, "bad_amount", "8,25"),
            (4, "malformed", ""),
        ],
    )


def test_keeps_latest_customer_record_including_nulls(lines, tmp_path):
    initial_df = lines(
        "1,Ann,North,2024-01-15", "2,Bo,East,", "2,Bo,West,", name="B.csv"
    )
    updates_df = lines("1,,South,", "2,broken", name="a.csv")
    customers_df = loads.load_customers(updates_df.union(initial_df), str(tmp_path))
    assert_rows_equal(
        customers_df, [(1, None, "South", None, 2), (2, "Bo", "West", None, 2)]
    )


def test_infers_narrowest_type_that_fits_all_values(lines):
    columns = [
        ("-2147483648", "", "int"),
        ("1", "2147483648", "bigint"),
        ("1", "NaN", "double"),
        ("2024-02-29", '"2024-03-01"', "date"),
        ("2024-02-29", "2024-02-29T23:59:59", "timestamp"),
        ("2024-02-29", "1", "string"),
        ("2023-02-29", "", "string"),
        ("", "", "string"),
    ]
    first_row, second_row, expected_types = zip(*columns)
    inferred_df = csv_lines.infer_types(
        lines(",".join(first_row), ",".join(second_row), "x"), len(columns)
    )
    assert_rows_equal(
        inferred_df.select("column_no", "inferred_type"),
        list(enumerate(expected_types, 1)),
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for file_name in ("a.csv", "b.csv"):
        (tmp_path / file_name).write_text("".join(f"{n}\n" for n in range(1, 3001)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = csv_lines.read_lines(spark, str(tmp_path))
        assert_rows_equal(
            lines_df.drop("file_name"), [(n, str(n)) for n in range(1, 3001)] * 2
        )


def test_legacy_text_is_trimmed_and_parsed_strictly(table):
    extract_rows = [
        (1, 5, " 15jAn2024 ", " -12.50", "Card  ", "completed   "),
        (2, None, "       .", ".", "      ", None),
        (3, 5, "30FEB2024", "********", None, ""),
        (4, 5, "15JAN24", "1e3", "\tCash", "x"),
    ]
    assert_rows_equal(
        legacy.from_legacy(table(extract_rows, LEGACY_EXTRACT)),
        [
            (1, 5, JAN, -12.5, "Card", "completed"),
            (2, None, None, None, None, None),
            (3, 5, None, None, None, None),
            (4, 5, None, None, "\tCash", "x"),
        ],
    )


def test_legacy_column_mapping_is_configurable(spark, table, tmp_path):
    extract_df = table([(1, 5, "15JAN2024", "2", "Card", "x")], LEGACY_EXTRACT)
    renamed_df = extract_df.withColumnRenamed("amt", "gross.value")
    with pytest.raises(readers.MissingColumnsError, match="amt"):
        loads.load_legacy(renamed_df, str(tmp_path))
    loads.load_legacy(
        renamed_df, str(tmp_path), legacy.LEGACY_COLUMNS | {"amount": "gross.value"}
    )
    loaded_df = readers.read_table(
        spark, str(tmp_path / loads.LEGACY_FOLDER), TRANSACTIONS
    )
    assert_rows_equal(loaded_df, [(1, 5, JAN, 2.0, "Card", "x")])


def test_dates_are_converted_to_legacy_format(table):
    dates_df = table([(date(2024, 3, 5),), (date(1, 12, 31),), (None,)], "day date")
    assert_rows_equal(
        legacy.with_legacy_dates(dates_df), [("05MAR2024",), ("31DEC0001",), (".",)]
    )


def test_five_digit_year_is_not_truncated(spark):
    dates_df = spark.sql("SELECT make_date(20244, 1, 10) AS day")
    assert_rows_equal(legacy.with_legacy_dates(dates_df), [("10JAN20244",)])
