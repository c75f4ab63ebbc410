"""Helpers for building rows, comparing results and computing brute-force reference values."""

import csv
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = float("nan"), float("inf")
JAN, FEB = date(2024, 1, 15), date(2024, 2, 20)


def make_transaction(
    transaction_id, amount=1.0, customer=1, day=JAN, method="Card", status="Completed"
):
    """Build a transaction row."""
    return transaction_id, customer, day, amount, method, status


def make_arrival(arrival_id, hour, *args, **kwargs):
    """Build a transaction feed row received at the start of the given hour."""
    return arrival_id, datetime(2026, 1, 1, hour), *make_transaction(*args, **kwargs)


def make_customer(customer_id, region="North", name="Ann", signup=None):
    """Build a customer row."""
    return customer_id, name, region, signup


def to_arrow(rows, schema):
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_parquet_file(path, rows, schema):
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, schema), path)
    return str(path)


def read_csv_files(directory):
    """Return the records of each CSV file in a directory, in filename order, using Python's csv reader."""
    records_by_file = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records_by_file.append(
                [tuple(record) for record in csv.reader(csv_file, strict=True)]
            )
    return records_by_file


def get_parquet_codecs(directory):
    """Return the compression codecs of all non-empty Parquet part files under a directory."""
    footers = map(pq.read_metadata, directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, comparing floats with a small tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df, node_prefix, metric):
    """Execute the DataFrame and sum a metric over final plan nodes whose names start with `node_prefix`."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(n) for n in range(node.children().size())]
            if node.nodeName().startswith(node_prefix):
                total += node.metrics().apply(metric).value()
    return total


def group_finite_values(pairs):
    """Return the sorted finite values for each key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].extend(
            [value] if value is not None and math.isfinite(value) else []
        )
    return {key: sorted(values) for key, values in groups.items()}


def compute_reference_quantile(values, probability, rule="discrete"):
    """Compute an exact quantile of sorted values directly from its definition."""
    if not values:
        return None
    probability = Fraction(str(probability))
    if rule == "linear":
        position = (len(values) - 1) * probability
        lower = values[math.floor(position)]
        upper = values[math.ceil(position)]
        return float(
            Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (position % 1)
        )
    position = len(values) * probability
    rank = max(math.ceil(position), 1)
    if rule == "def5" and position == rank < len(values):
        return float((Fraction(values[rank - 1]) + Fraction(values[rank])) / 2)
    return values[rank - 1]


def rank_gap(values, estimate, probability):
    """Return the absolute rank error of a quantile estimate, which must be one of the sorted values."""
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    assert min_rank <= max_rank, f"{estimate} is not one of the values"
    target_rank = math.ceil(len(values) * probability)
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def assert_approx_quartiles(row, values, accuracy):
    """Check a row of approximate quartiles against the sorted values of its group."""
    assert row.num_amounts == len(values)
    if not values:
        assert row.q1 is row.q3 is row.iqr is None
        return
    assert rank_gap(values, row.q1, 0.25) <= len(values) / accuracy + 1
    assert rank_gap(values, row.q3, 0.75) <= len(values) / accuracy + 1
    assert row.iqr == row.q3 - row.q1 >= 0


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
