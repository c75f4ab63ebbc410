"""Tests for reading CSV and Parquet inputs, and for output compatibility with external readers."""

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import desc, spark_partition_id

from tallyfence.schemas import CUSTOMERS, TRANSACTIONS
from tallyfence.sources import readers, writers
from tallyfence.storage.settings import session_settings
from tests.awkward_tables import TEXTS
from tests.support import (
    JAN,
    assert_rows_equal,
    read_csv_files,
    make_customer,
    get_executed_plan,
    make_transaction,
    write_parquet_file,
)

CUSTOMER_HEADER = "CustomerID,Name,Region,SignupDate"
EDGE_CASE_CUSTOMERS = [
    make_customer(n, text, text, JAN) for n, text in enumerate(TEXTS)
]


@pytest.mark.parametrize(
    ("name", "file_format"),
    [("a.PARQ", "parquet"), ("b", "parquet"), ("c.Csv", "csv"), ("d", "csv")],
)
def test_detects_format_from_extension_or_content(
    spark, table, tmp_path, name, file_format
):
    transactions = [
        make_transaction(1, 0.1 + 0.2),
        make_transaction(2, None, None, None),
    ]
    path = (tmp_path / name).as_uri()
    write = {"parquet": writers.write_parquet, "csv": writers.write_csv}[file_format]
    assert write(table(transactions, TRANSACTIONS), path) == 2
    assert readers.detect_format(spark, path) == file_format
    assert_rows_equal(readers.read_table(spark, path, TRANSACTIONS), transactions)


@pytest.mark.parametrize("name", ["absent", "absent.csv", "absent.parquet"])
def test_missing_path_raises(spark, tmp_path, name):
    with pytest.raises((FileNotFoundError, AnalysisException)):
        readers.read_table(spark, str(tmp_path / name), TRANSACTIONS)


def test_resolves_columns_by_name_and_casts_to_schema(spark, tmp_path):
    schema = (
        "SIGNUPDATE timestamp_ntz, Area string, Name string, extra int, CustomerID int"
    )
    path = write_parquet_file(
        tmp_path / "c", [(datetime(2024, 1, 15, 23), "North", "Ann", 0, 1)], schema
    )
    with pytest.raises(readers.MissingColumnsError, match="region"):
        readers.read_table(spark, path, CUSTOMERS)
    customers_df = readers.read_table(
        spark, path, CUSTOMERS, columns={"region": "area"}
    )
    assert customers_df.schema.simpleString() == CUSTOMERS.simpleString()
    assert_rows_equal(customers_df, [make_customer(1, signup=JAN)])


def test_unparseable_csv_value_becomes_null(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text("CustomerID,Name,Region,SignupDate\r\n1,Ann,North,soon\r\n")
    assert_rows_equal(
        readers.read_table(spark, str(path), CUSTOMERS), [make_customer(1)]
    )
    assert readers.read_any(spark, str(path)).dtypes[0] == ("CustomerID", "int")


@pytest.mark.parametrize("block_bytes", [2000, 10**8])
def test_csv_rows_are_independent_of_partition_size(spark, tmp_path, block_bytes):
    lines = [
        f'{n},"say ""hi"", Ann",North,' + ("\r\n" if n % 2 else "\n")
        for n in range(500)
    ]
    (tmp_path / "c.csv").write_bytes("".join([f"{CUSTOMER_HEADER}\n", *lines]).encode())
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
    ):
        customers_df = readers.read_table(spark, str(tmp_path), CUSTOMERS)
        partition_ids = set(customers_df.select(spark_partition_id()).collect())
        assert (len(partition_ids) > 1) == (block_bytes == 2000)
        assert_rows_equal(
            customers_df, [make_customer(n, name='say "hi", Ann') for n in range(500)]
        )


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("broken_lines", [[9], [9, 20]])
def test_unclosed_quote_raises(spark, tmp_path, multi_line, broken_lines):
    # The unclosed quotes are synthetic test data.
    lines = [
        f'{n},"Ann,North,' if n in broken_lines else f"{n},Ann,North,"
        for n in range(100)
    ]
    (tmp_path / "c.csv").write_text("\n".join([CUSTOMER_HEADER, *lines]))
    with pytest.raises(Exception, match="c.csv"):
        readers.read_table(
            spark, str(tmp_path), CUSTOMERS, multi_line=multi_line
        ).collect()


def test_csv_round_trips_edge_case_strings_across_readers(spark, table, tmp_path):
    writers.write_csv(
        table(EDGE_CASE_CUSTOMERS, CUSTOMERS).repartition(3), str(tmp_path)
    )
    csv_parts = read_csv_files(tmp_path)
    headers = [header for header, *_ in csv_parts]
    assert headers == [("CustomerID", "Name", "Region", "SignupDate")] * 3
    records = [record for _, *part_records in csv_parts for record in part_records]
    assert_rows_equal(
        [row[:2] for row in records], [(str(n), t or "") for n, t in enumerate(TEXTS)]
    )
    expected = [
        make_customer(n, text or None, text or None, JAN)
        for n, text in enumerate(TEXTS)
    ]
    assert_rows_equal(
        readers.read_csv_export(spark, str(tmp_path), CUSTOMERS), expected
    )
    assert_rows_equal(
        readers.read_table(spark, str(tmp_path), CUSTOMERS, multi_line=True), expected
    )


def test_csv_rows_are_globally_sorted_in_filename_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writers, "ROWS_PER_FILE", 1)
    ids_df = spark.range(1500)
    sorted_df = writers.sort_for_write(ids_df, [desc("id")], num_rows=1500)
    assert writers.write_csv(sorted_df, str(tmp_path), split=False) == 1500
    csv_parts = read_csv_files(tmp_path)
    assert len(csv_parts) > 1000
    assert [int(row[0]) for _, *rows in csv_parts for row in rows] == list(
        range(1499, -1, -1)
    )
    exported_df = readers.read_csv_export(spark, str(tmp_path), ids_df.schema)
    positions_df = readers.with_file_positions(exported_df).select("id", "row_no")
    assert_rows_equal(positions_df, [(n, 1500 - n) for n in range(1500)])


def test_single_file_write_overwrites_existing_files(spark, tmp_path):
    writers.write_csv(spark.range(100, numPartitions=4), str(tmp_path))
    sorted_df = writers.sort_for_write(spark.range(3), [desc("id")], single_file=True)
    writers.write_csv(sorted_df, str(tmp_path), split=False)
    assert read_csv_files(tmp_path) == [[("id",), ("2",), ("1",), ("0",)]]


def test_json_lines_distinguish_empty_string_from_null(spark, table, tmp_path):
    writers.write_json_lines(table(EDGE_CASE_CUSTOMERS, CUSTOMERS), str(tmp_path))
    lines = [
        line
        for path in tmp_path.glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    names = {
        record["customer_id"]: record["customer_name"]
        for record in map(json.loads, lines)
    }
    assert names == dict(enumerate(TEXTS))
    assert_rows_equal(
        readers.read_json_lines(spark, str(tmp_path), CUSTOMERS), EDGE_CASE_CUSTOMERS
    )


def test_partitions_by_exact_region_and_prunes_on_read(spark, table, tmp_path):
    regions = ["North", "north", "007", "7", "a=b/c", "Île", "long " * 120]
    customers = [make_customer(n, region) for n, region in enumerate(regions)]
    assert writers.write_by_region(table(customers, CUSTOMERS), str(tmp_path)) == len(
        regions
    )
    assert len(list(tmp_path.glob("region=*"))) == len(regions)
    for row, region in zip(customers, regions):
        region_df = readers.read_by_region(spark, str(tmp_path), CUSTOMERS, region)
        assert "PartitionFilters: []" not in get_executed_plan(region_df)
        assert_rows_equal(region_df, [row])


def test_hashes_only_regions_too_long_for_directory_names(spark, table, tmp_path, log):
    within_limit_rows = [
        make_customer(n, region)
        for n, region in enumerate(["x" * 81, "y" * 248, "/" * 82])
    ]
    writers.write_by_region(table(within_limit_rows, CUSTOMERS), str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select(*CUSTOMERS.names), within_limit_rows
    )
    assert not log.text
    writers.write_by_region(
        table([make_customer(1, "/" * 83)], CUSTOMERS), str(tmp_path)
    )
    assert "1 rows are filed under a digest" in log.text
