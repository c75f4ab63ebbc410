"""Tests that compare exact and approximate quantiles with reference values from sorted lists."""

import math
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfence.functions.ranks import EXACT_RULES, Quantile
from tallyfence.operators.distributions import trailing_quartiles
from tallyfence.operators.quantiles import (
    exact_quantiles,
    quartiles,
    with_group_quartiles,
)
from tallyfence.operators.sensitivity import audit_quartile_accuracy
from tests.support import (
    INF,
    NAN,
    assert_approx_quartiles,
    assert_rows_equal,
    group_finite_values,
    compute_reference_quantile,
    rank_gap,
)

KEY_AMOUNT_SCHEMA = "key string, amount double"
PROBABILITIES = (0, 0.07, 0.25, 0.5, 0.75, 0.99, 1)


def generate_edge_case_groups():
    """Return (key, amount) rows covering small groups, ties, adjacent doubles and all magnitudes."""
    rng = random.Random(3)
    groups = {
        str(size): [float(rng.randrange(9)) for _ in range(size)]
        for size in range(1, 13)
    }
    groups |= {
        None: [rng.gauss(0, 50) for _ in range(100)] + [None, NAN, INF, -INF],
        "": [9.99] * 300 + [0.0, -0.0, 10.0],
        "no amounts": [None, NAN],
        "neighbours": [1 + n * math.ulp(1.0) for n in range(200)] + [1.001],
        "magnitudes": [
            sign * 10.0**power for power in range(-320, 300, 9) for sign in (1, -1)
        ],
    }
    return [(key, value) for key, values in groups.items() for value in values]


def generate_large_groups():
    rng = random.Random(5)
    rows = [("wide", round(rng.lognormvariate(4, 1), 2)) for _ in range(60_000)]
    return (
        rows
        + [("rising", float(n)) for n in range(30_000)]
        + generate_edge_case_groups()
    )


@pytest.mark.parametrize(
    ("rule", "q1", "q3"),
    [
        ("approx", 1.0, 3.0),
        ("discrete", 1.0, 3.0),
        ("def5", 1.5, 3.5),
        ("linear", 1.75, 3.25),
    ],
)
def test_quartile_rules_match_known_values(table, rule, q1, q3):
    df = table([("a", float(n)) for n in (4, 2, 1, 3)], KEY_AMOUNT_SCHEMA)
    assert_rows_equal(quartiles(df, ["key"], rule=rule), [("a", 4, q1, q3, q3 - q1)])


def test_interpolation_between_extreme_amounts_does_not_overflow(table):
    stats_df = quartiles(
        table([("a", -1.6e308), ("a", 1.6e308)], KEY_AMOUNT_SCHEMA),
        ["key"],
        rule="linear",
    )
    assert_rows_equal(stats_df.select("q1", "q3"), [(-0.8e308, 0.8e308)])


@pytest.mark.parametrize("max_sorted_rows", [5, 100_000])
@pytest.mark.parametrize("rule", EXACT_RULES)
def test_exact_quantiles_match_reference(table, rule, max_sorted_rows):
    quantile_specs = {
        f"p{index}": Quantile(probability, rule)
        for index, probability in enumerate(PROBABILITIES)
    }
    df = table(generate_edge_case_groups(), KEY_AMOUNT_SCHEMA)
    expected = [
        (
            key,
            len(values),
            *[
                compute_reference_quantile(values, probability, rule)
                for probability in PROBABILITIES
            ],
        )
        for key, values in group_finite_values(generate_edge_case_groups()).items()
    ]
    assert_rows_equal(
        exact_quantiles(df, ["key"], "amount", quantile_specs, max_sorted_rows),
        expected,
    )


def test_quantiles_are_exact_when_buckets_exceed_sort_limit(table, either_join):
    df = table(generate_edge_case_groups(), KEY_AMOUNT_SCHEMA)
    result_df = exact_quantiles(
        df, ["key"], "amount", {"q": Quantile(0.25)}, max_sorted_rows=2
    )
    expected = {
        key: compute_reference_quantile(values, 0.25)
        for key, values in group_finite_values(generate_edge_case_groups()).items()
    }
    assert {row.key: row.q for row in result_df.collect()} == expected


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats(), max_size=60))
def test_global_quartiles_match_reference_for_arbitrary_doubles(table, amounts):
    rows = [("a", amount) for amount in amounts]
    values = group_finite_values(rows).get("a", [])
    stats = quartiles(table(rows, KEY_AMOUNT_SCHEMA), [], rule="discrete").first()
    assert stats[:3] == (
        len(values),
        compute_reference_quantile(values, 0.25),
        compute_reference_quantile(values, 0.75),
    )


@pytest.mark.parametrize("rule", EXACT_RULES)
def test_group_quartiles_match_reference_for_small_and_large_groups(table, rule):
    rows = generate_edge_case_groups()
    groups = group_finite_values(rows)
    result_df = with_group_quartiles(
        table(rows, KEY_AMOUNT_SCHEMA), ["key"], rule=rule, max_sorted_rows=50
    )
    expected = [
        (
            key,
            compute_reference_quantile(groups[key], 0.25, rule),
            compute_reference_quantile(groups[key], 0.75, rule),
        )
        for key, _ in rows
    ]
    assert_rows_equal(result_df.select("key", "q1", "q3"), expected)


@pytest.mark.parametrize("accuracy", [1000, 10_000])
def test_sketches_merged_across_partitions_stay_within_rank_error_bound(
    spark, accuracy
):
    num_rows = 3_000_017
    ranks_df = spark.range(num_rows, numPartitions=300).selectExpr(
        f"id * 7919 % {num_rows} + 1D AS amount"
    )
    stats = quartiles(ranks_df, [], rule="approx", accuracy=accuracy).first()
    assert_approx_quartiles(stats, range(1, num_rows + 1), accuracy)


@pytest.mark.parametrize("accuracy", [100, 10_000, 10**6])
def test_approximate_quartiles_stay_within_rank_error_bound(table, accuracy):
    groups = group_finite_values(generate_large_groups())
    df = table(generate_large_groups(), KEY_AMOUNT_SCHEMA).repartition(11)
    stats = quartiles(df, ["key"], rule="approx", accuracy=accuracy).collect()
    assert {row.key for row in stats} == groups.keys()
    for row in stats:
        assert_approx_quartiles(row, groups[row.key], accuracy)


def test_accuracy_audit_reports_actual_rank_error(table):
    groups = {
        key: values
        for key, values in group_finite_values(generate_large_groups()).items()
        if values
    }
    audit_rows = audit_quartile_accuracy(
        table(generate_large_groups(), KEY_AMOUNT_SCHEMA), ["key"], (10, 1000)
    ).collect()
    assert len({row[:3] for row in audit_rows}) == len(audit_rows) == len(groups) * 4
    assert any(row.rank_gap for row in audit_rows)
    for row in audit_rows:
        values, probability = groups[row.key], row.quartile / 4
        assert (row.num_amounts, row.exact_amt) == (
            len(values),
            compute_reference_quantile(values, probability),
        )
        assert row.rank_gap == rank_gap(values, row.approx_amt, probability)
        assert row.rank_gap <= len(values) / row.accuracy + 1


def test_trailing_quartiles_cover_twelve_calendar_months(table):
    rng = random.Random(8)
    months = [*range(14), 24, 25, 60]
    rows = [
        ("a", month, rng.gauss(10 * month, 50)) for month in months for _ in range(4000)
    ]
    rows += [("b", 0, 1.0), ("b", 11, None), ("b", 12, None), (None, 3, 2.0)]
    dated_rows = [
        (key, date(2020 + month // 12, month % 12 + 1, 28), amount)
        for key, month, amount in rows
    ]
    ledger_df = table(
        [*dated_rows, ("c", None, 1.0)], "key string, tran_date date, amount double"
    )
    stats_by_window = {
        row[:2]: row for row in trailing_quartiles(ledger_df, ["key"]).collect()
    }
    for key, end_month in {row[:2] for row in rows}:
        window_values = group_finite_values(
            (row_key, amount)
            for row_key, month, amount in rows
            if end_month - 11 <= month <= end_month
        )
        stats = stats_by_window.pop(
            (key, f"{2020 + end_month // 12}{end_month % 12 + 1:02d}")
        )
        assert_approx_quartiles(stats, window_values[key], 1000)
    assert not stats_by_window


@pytest.mark.parametrize(
    ("share", "rule"), [(1.5, "linear"), (NAN, "def5"), (0.5, "nearest")]
)
def test_quantile_rejects_invalid_probability_or_rule(share, rule):
    with pytest.raises(ValueError):
        Quantile(share, rule)
