"""Tests for the named queries on a small transaction dataset with hand-calculated results.

North has the amounts -60, 10, 20, 30, 40, 50, 112 and 198. Its quartiles are 10 and 50 with the
discrete method, 15 and 81 with averaging, and 17.5 and 65.5 with linear interpolation.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from tallyfence import plans
from tallyfence.plans.tables import SCHEMAS
from tests.support import (
    FEB,
    JAN,
    NAN,
    assert_rows_equal,
    read_csv_files,
    make_customer,
    collect_rows,
    make_transaction,
    write_parquet_file,
)

NOON = datetime(2026, 1, 1, 12)
NORTH = [-60.0, 10.0, 20.0, 30.0, 40.0, 50.0, 112.0, 198.0]


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


TABLES = {
    "txns": [
        make_transaction(1, -60.0, status="Refunded"),
        *[make_transaction(n + 1, NORTH[n]) for n in (1, 2, 3, 4)],
        make_transaction(6, 50.0, 2, FEB),
        make_transaction(7, 112.0, 2, FEB, status="completed"),
        make_transaction(8, 198.0, 2, FEB),
        make_transaction(9, NAN, 2, None, "Coupon", ""),
        make_transaction(10, 7.0, 3),
        make_transaction(11, 5.0, 9),
        make_transaction(12, None, 9, FEB),
    ],
    "customers": [
        make_customer(1),
        make_customer(2),
        make_customer(3, "north"),
        make_customer(4, " NORTH"),
    ],
    "report_regions": [("NORTH",), ("NORTH",), ("South",)],
    "customer_updates": [
        (2, minutes_after_noon(30), *make_customer(2, "South", None)),
        (1, minutes_after_noon(30), *make_customer(2, "East")),
        (3, minutes_after_noon(100), *make_customer(9, "South", "Bo")),
    ],
    "txn_arrivals": [
        (n, minutes_after_noon(minutes), *make_transaction(n, customer=customer_id))
        for n, minutes, customer_id in zip(
            range(6), [29, 30, 500, 99, 101, 0], [2, 2, 2, 9, 9, None]
        )
    ],
}

EXPECTED_RESULTS = {
    "status_payment_summary": [
        ("North", "Card", "Completed", 6, 348.0, 58.0, 0, 0.75),
        ("North", "Card", "Refunded", 1, -60.0, -60.0, 1, 0.125),
        ("North", "Card", "Unknown", 1, 112.0, 112.0, 0, 0.125),
        ("North", "Coupon", "Unknown", 1, None, None, 0, 1.0),
        ("north", "Card", "Completed", 1, 7.0, 7.0, 0, 1.0),
        ("Unknown", "Card", "Completed", 2, 5.0, 5.0, 0, 1.0),
    ],
    "region_amount_profile": [
        ("North", 8, 1, 50.0, math.sqrt(40_848 / 7), *[-60.0] * 3, 35.0, *[198.0] * 3),
        ("north", 1, 0, 7.0, None, *[7.0] * 7),
        ("Unknown", 1, 1, 5.0, None, *[5.0] * 7),
    ],
    "region_month_box_stats": [
        ("North", "202401", 5, 10.0, 10.0, 20.0, 30.0, 40.0, 0, 1),
        ("North", "202402", 3, 50.0, 50.0, 112.0, 198.0, 198.0, 0, 0),
        ("north", "202401", 1, *[7.0] * 5, 0, 0),
        ("Unknown", "202401", 1, *[5.0] * 5, 0, 0),
    ],
    "fence_factor_sweep": [
        ("North", 1.0, -30.0, 90.0, 1, 2, 0.375),
        ("North", 1.5, -50.0, 110.0, 1, 2, 0.375),
        ("North", 2.0, -70.0, 130.0, 0, 1, 0.125),
        ("North", 3.0, -110.0, 170.0, 0, 1, 0.125),
        ("North", 5.0, -190.0, 250.0, 0, 0, 0.0),
        *[
            ("north", factor, 7.0, 7.0, 0, 0, 0.0)
            for factor in (1.0, 1.5, 2.0, 3.0, 5.0)
        ],
        *[
            ("Unknown", factor, 5.0, 5.0, 0, 0, 0.0)
            for factor in (1.0, 1.5, 2.0, 3.0, 5.0)
        ],
    ],
    "quartile_definition_impact": [
        ("North", "discrete", 10.0, 50.0, 2, 1, 2),
        ("North", "def5", 15.0, 81.0, 1, 0, 0),
        ("North", "linear", 17.5, 65.5, 1, 1, 1),
        *[
            ("north", method, 7.0, 7.0, 0, 0, 0)
            for method in ("discrete", "def5", "linear")
        ],
        *[
            ("Unknown", method, 5.0, 5.0, 0, 0, 0)
            for method in ("discrete", "def5", "linear")
        ],
    ],
    "customer_outlier_summary": [
        (1, "North", 5, 0, 1, None, -60.0),
        (2, "North", 4, 2, 0, 310.0, None),
    ],
    "customer_iqr_outliers": [(1, 1, -60.0, 10.0, 30.0, "Low")],
    "monthly_outlier_impact": [
        ("North", "202401", 5, 1, 40.0, 8.0, 100.0, 25.0),
        ("North", "202402", 3, 2, 360.0, 120.0, 50.0, 50.0),
        ("North", None, 1, 0, *[None] * 4),
        ("north", "202401", 1, 0, *[7.0] * 4),
        ("Unknown", "202401", 1, 0, *[5.0] * 4),
        ("Unknown", "202402", 1, 0, *[None] * 4),
    ],
    "outlier_value_counts": [("Normal", 10, 1), ("High", 1, 2), ("Low", 1, 3)],
    "region_flag_crosstab": [
        ("North", 1, 1, 7),
        ("north", 0, 0, 1),
        ("Unknown", 0, 0, 2),
    ],
    "flagged_preview": [
        (1, "North", 198.0, 8, "High"),
        (2, "North", 112.0, 7, "Normal"),
        (3, "North", 50.0, 6, "Normal"),
        (4, "North", 40.0, 5, "Normal"),
        (5, "North", 30.0, 4, "Normal"),
    ],
    "events_iqr": [
        (0, "view", -60.0, 17.5, 65.5, 48.0, "Low"),
        *[(n, "view", NORTH[n], 17.5, 65.5, 48.0, "Normal") for n in range(1, 7)],
        (7, "view", 198.0, 17.5, 65.5, 48.0, "High"),
        (8, None, None, None, None, None, "Normal"),
    ],
    "region_report_monthly": [
        ("NORTH", "North", "202401", 40.0),
        ("NORTH", "North", "202402", 360.0),
        ("NORTH", "North", None, None),
        ("NORTH", "north", "202401", 7.0),
    ],
    "value_domains": [
        ("status", "Completed", 9, True),
        ("status", "Refunded", 1, True),
        ("status", "completed", 1, False),
        ("status", "", 1, True),
        ("payment_method", "Card", 11, True),
        ("payment_method", "Coupon", 1, False),
        ("region", "North", 2, True),
        ("region", "north", 1, False),
        ("region", " NORTH", 1, False),
    ],
    "orphan_customer_report": [(9, "Unknown_9", 2, 5.0, JAN, FEB)],
    "region_spelling_audit": [
        ("North", "NORTH", 3, 2, 9),
        ("north", "NORTH", 3, 1, 1),
        (" NORTH", "NORTH", 3, 1, 0),
    ],
    "export_sorted_outliers": [
        (1, "North", 198.0, 8, "High"),
        (2, "North", 112.0, 7, "High"),
        *[(8 - n, "North", NORTH[n], n + 1, "Normal") for n in range(1, 6)],
        (8, "North", -60.0, 1, "Low"),
        (9, "North", None, 9, "Normal"),
        (10, "Unknown", 5.0, 11, "Normal"),
        (11, "Unknown", None, 12, "Normal"),
        (12, "north", 7.0, 10, "Normal"),
    ],
    "restate_monthly_for_customer_updates": [
        ("202402", "North", "South", 3, 360.0),
        (None, "North", "South", 1, None),
        ("202401", "Unknown", "South", 1, 5.0),
        ("202402", "Unknown", "South", 1, None),
    ],
    "customer_as_of_lookup": [
        (0, 0, 2, 1.0, "202401", None, "Ann", "North", None),
        (1, 1, 2, 1.0, "202401", 2, "Unknown_2", "South", None),
        (2, 2, 2, 1.0, "202401", 2, "Unknown_2", "South", None),
        (3, 3, 9, 1.0, "202401", None, "Unknown_9", "Unknown", None),
        (4, 4, 9, 1.0, "202401", 3, "Bo", "South", None),
        (5, 5, None, 1.0, "202401", None, None, "Unknown", None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_parquet_file(folder / f"{name}.parquet", rows, SCHEMAS[name])
    events = [*((n, "view", value) for n, value in enumerate(NORTH)), (8, None, NAN)]
    write_parquet_file(
        folder / "events.parquet",
        events,
        "event_id long, event_type string, value double",
    )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_query(name):
        return collect_rows(plans.catalog()[name](spark, data_dir))

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED_RESULTS[name])


def test_restated_summary_is_written_with_updated_regions(spark, data_dir, tmp_path):
    plans.updates.restate_monthly_for_customer_updates(spark, data_dir, str(tmp_path))
    csv_files = read_csv_files(tmp_path / "restated" / "monthly_region.csv")
    assert [",".join(record) for _, *records in csv_files for record in records] == [
        "North,202401,5,40.0,8.0,1",
        "South,,1,,,0",
        "South,202401,1,5.0,5.0,0",
        "South,202402,4,360.0,120.0,0",
        "north,202401,1,7.0,7.0,0",
    ]
