"""Tests for outlier flagging, iterative trimming and flag reports."""

import random

import pytest

from tallyfence.functions.fences import Fences
from tallyfence.jobs import reporting
from tallyfence.operators import outliers, reports
from tallyfence.operators.outliers import OutlierRule, flag_outliers
from tallyfence.operators.peeling import trim_outliers_iteratively
from tallyfence.operators.quantiles import QUARTILE_RULES
from tallyfence.storage.scratch import snapshot
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    group_finite_values,
    compute_reference_quantile,
    collect_rows,
)

REGION_AMOUNT_SCHEMA = "region string, amount double"
DISCRETE_RULE = OutlierRule("discrete")

# Adding a few amounts to these leaves the quartiles at 10 and 20 and the fences at -5 and 35.
INLIER_AMOUNTS = [10.0] * 10 + [20.0] * 10


def make_north_rows(amounts):
    return [("North", amount) for amount in amounts]


def remove_outliers_brute_force(values, factor):
    iteration = 0
    while values:
        iteration += 1
        q1 = compute_reference_quantile(values, 0.25)
        q3 = compute_reference_quantile(values, 0.75)
        lower_fence, upper_fence = q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)
        outlier_counts = sum(value > upper_fence for value in values), sum(
            value < lower_fence for value in values
        )
        yield iteration, len(values), q1, q3, *outlier_counts
        values = (
            [value for value in values if lower_fence <= value <= upper_fence]
            if any(outlier_counts)
            else []
        )


@pytest.mark.parametrize("quartile_rule", QUARTILE_RULES)
def test_amount_equal_to_fence_is_not_an_outlier(table, quartile_rule):
    amounts = [*INLIER_AMOUNTS, -5.01, -5.0, 35.0, 35.01, None, NAN, INF]
    df = table(make_north_rows(amounts), REGION_AMOUNT_SCHEMA)
    flagged_df = flag_outliers(df, ["region"], rule=OutlierRule(quartile_rule))
    assert flagged_df.count() == len(amounts)
    assert_rows_equal(
        outliers.filter_outliers(flagged_df),
        [
            ("North", -5.01, 10.0, 20.0, 10.0, "Low"),
            ("North", 35.01, 10.0, 20.0, 10.0, "High"),
        ],
    )


def test_fences_are_computed_per_group(table, either_join):
    rows = [(None, amount) for amount in [*INLIER_AMOUNTS, 500.0]] + [
        ("", 500.0),
        ("Internal", None),
    ]
    flagged_df = flag_outliers(
        table(rows, "kind string, value double"), ["kind"], "value", DISCRETE_RULE
    )
    assert_rows_equal(
        flagged_df.filter("value IS NULL OR value = 500").select(
            "kind", "q3", "outlier_flag"
        ),
        [(None, 20.0, "High"), ("", 500.0, "Normal"), ("Internal", None, "Normal")],
    )


@pytest.mark.parametrize(("factor", "count"), [(0, 3), (1.5, 2), (3, 1)])
def test_wider_fences_flag_fewer_rows(table, factor, count):
    df = table(
        make_north_rows([*INLIER_AMOUNTS, 21.0, 40.0, 60.0]), REGION_AMOUNT_SCHEMA
    )
    flagged_df = flag_outliers(df, ["region"], rule=OutlierRule(fence_factor=factor))
    assert outliers.filter_outliers(flagged_df).count() == count


@pytest.mark.parametrize(
    "setting", [{"quartile_rule": "exact"}, {"fence_factor": -1}, {"accuracy": 0}]
)
def test_outlier_rule_rejects_invalid_settings_on_init(setting):
    with pytest.raises(ValueError):
        OutlierRule(**setting)


def test_top_outliers_breaks_ties_by_transaction_id(table):
    amounts = [*INLIER_AMOUNTS, 90.0, 80.0, 90.0, -70.0]
    rows = [("North", amount, -n) for n, amount in enumerate(amounts)]
    flagged_df = flag_outliers(
        table(rows, f"{REGION_AMOUNT_SCHEMA}, transaction_id bigint"), ["region"]
    )
    assert_rows_equal(
        outliers.top_outliers(flagged_df, size=2),
        [
            ("North", "High", 1, -22, 90.0, 35.0),
            ("North", "High", 2, -20, 90.0, 35.0),
            ("North", "Low", 1, -23, -70.0, -5.0),
        ],
    )


def test_detects_flag_changes_on_existing_rows_after_append(table):
    existing_df = table(
        [*make_north_rows([*INLIER_AMOUNTS, 40.0, 900.0]), ("South", 1.0)],
        REGION_AMOUNT_SCHEMA,
    )
    appended_df = table(
        [*make_north_rows([30.0] * 10), ("West", 5.0)], REGION_AMOUNT_SCHEMA
    )
    changed_df = outliers.find_flag_changes_after_append(
        existing_df, appended_df, ["region"], DISCRETE_RULE
    )
    assert_rows_equal(changed_df, [("North", 40.0, "High", "Normal")])


@pytest.mark.parametrize("factor", [0.5, 1.5])
def test_iterative_trimming_matches_brute_force(table, factor):
    rng = random.Random(2)
    rows = [("heavy tail", rng.paretovariate(0.5)) for _ in range(8000)]
    rows += [("narrow", 1000 + rng.gauss(0, 0.3) ** 3) for _ in range(20_000)]
    rows += [(None, sign * 2.0**power) for power in range(60) for sign in (1, 1, -1)]
    rows += [("ties", 9.99)] * 50 + [
        ("ties", 0.0),
        ("one", 5.0),
        ("none", None),
        ("none", NAN),
    ]
    expected = {
        (region, *iteration_stats)
        for region, values in group_finite_values(rows).items()
        for iteration_stats in remove_outliers_brute_force(values, factor)
    }
    actual = collect_rows(
        trim_outliers_iteratively(
            table(rows, REGION_AMOUNT_SCHEMA), ["region"], fences=Fences(factor)
        )
    )
    assert len(actual) == len(expected) > 15
    assert set(actual) == expected


def test_report_matches_regions_case_insensitively_and_lists_empty_regions(
    spark, table, log
):
    df = table(
        [*make_north_rows([*INLIER_AMOUNTS, 100.0]), ("north", 100.0), (" North", 1.0)],
        REGION_AMOUNT_SCHEMA,
    )
    totals = snapshot(outliers.flag_totals(flag_outliers(df, ["region"])))
    report_df = reports.flag_report(
        totals, reports.build_region_requests(spark, ["NORTH", "NORTH", "Polar"])
    )
    assert_rows_equal(
        report_df,
        [
            ("NORTH", "High", 1, 100.0, 100.0, 100.0, 100.0),
            ("NORTH", "Normal", 21, 400 / 21, 400.0, 10.0, 100.0),
            ("Polar", None, 0, None, None, None, None),
        ],
    )
    reporting.log_flag_report(report_df)
    lines = [message.strip().partition(",")[0] for message in log.messages]
    assert lines == [
        "Region report: NORTH",
        "outlier_flag='High'",
        "outlier_flag='Normal'",
        "Region report: Polar",
        "No transactions",
    ]


def test_reflagging_overwrites_existing_flag_columns(table):
    df = table(
        [("a", amount) for amount in (1.0, 2.0, 3.0, 4.0, 9.0)], REGION_AMOUNT_SCHEMA
    )
    flagged_df = flag_outliers(df, ["region"])
    reflagged_df = flag_outliers(
        flagged_df, ["region"], rule=OutlierRule(fence_factor=3)
    )
    assert_rows_equal(
        reflagged_df.filter("amount = 9"), [("a", 9.0, 2.0, 4.0, 2.0, "Normal")]
    )
