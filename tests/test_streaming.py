"""Streaming tests that simulate a failure after output is written but before the batch commits."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyfence import schemas
from tallyfence.storage.settings import session_settings
from tallyfence.streaming import arrivals, ingest, runtime
from tallyfence.streaming.runtime import StreamSink, StreamSource
from tests.support import (
    FEB,
    NAN,
    make_arrival,
    assert_approx_quartiles,
    assert_rows_equal,
    make_customer,
    group_finite_values,
    to_arrow,
    make_transaction,
    write_parquet_file,
)


@pytest.fixture
def customers(table):
    return table([make_customer(1), make_customer(2, "South")], schemas.CUSTOMERS)


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream the first file, delete its checkpoint commit, then restart with one file per batch."""

    def run_stream(start_query, first_batch, *later_batches, schema=schemas.ARRIVALS):
        source = StreamSource(
            spark, str(tmp_path / "feed"), schema, max_bytes_per_batch=1
        )
        sink = StreamSink(spark, str(tmp_path / "out"))
        write_parquet_file(tmp_path / "feed" / "first.parquet", first_batch, schema)
        start_query(source, sink).awaitTermination()
        for commit_file in Path(sink.folder("checkpoint"), "commits").iterdir():
            commit_file.unlink()
        for index, rows in enumerate(later_batches):
            write_parquet_file(
                tmp_path / "feed" / f"later-{index}.parquet", rows, schema
            )
        start_query(source, sink).awaitTermination()
        return sink

    return run_stream


def test_arrivals_are_enriched_exactly_once(deliver, customers, either_join):
    sink = deliver(
        lambda source, sink: arrivals.enrich_arrivals(source, customers, sink),
        [make_arrival(1, 1, 7), make_arrival(2, 1, 8, customer=9)],
        [make_arrival(3, 0, 7)],
    )
    enriched_df = sink.read_rows(arrivals.ENRICHED_ARRIVALS).select(
        "arrival_id", "customer_name"
    )
    assert_rows_equal(enriched_df, [(1, "Ann"), (2, "Unknown_9"), (3, "Ann")])


def test_drops_duplicates_and_keeps_corrections(deliver):
    sink = deliver(
        arrivals.drop_resends,
        [
            make_arrival(1, 1, 7),
            make_arrival(2, 2, 7),
            make_arrival(3, 2, 8, NAN, status=None),
        ],
        [
            make_arrival(4, 3, 7),
            make_arrival(5, 3, 7, 2.0),
            make_arrival(6, 3, 8, None, status=None),
        ],
        [make_arrival(7, 0, 7, 2.0), make_arrival(8, 4, 8, None, status="")],
    )
    assert_rows_equal(
        sink.read_rows(schemas.TRANSACTIONS),
        [
            make_transaction(7),
            make_transaction(7, 2.0),
            make_transaction(8, None, status=None),
            make_transaction(8, None, status=""),
        ],
    )


def test_late_rows_are_aggregated_by_transaction_month(deliver, customers, either_join):
    sink = deliver(
        lambda source, sink: arrivals.summarise_months(source, customers, sink),
        [make_arrival(1, 9, 1, 10.0), make_arrival(2, 9, 2, NAN, 2, FEB)],
        [make_arrival(3, 0, 3, -4.0)],
        [make_arrival(4, 1, 1, 10.0, None, None)],
    )
    assert_rows_equal(
        sink.read_summary(schemas.MONTHLY),
        [
            ("North", "202401", 2, 6.0, 3.0, 1),
            ("South", "202402", 1, None, None, 0),
            ("Unknown", None, 1, 10.0, 10.0, 0),
        ],
    )


def test_retention_deletes_only_old_summaries_from_current_run(
    deliver, customers, monkeypatch
):
    monkeypatch.setattr(runtime, "SUMMARY_VERSIONS_KEPT", 1)
    sink = deliver(
        lambda source, sink: arrivals.summarise_months(source, customers, sink),
        [make_arrival(1, 1, 1)],
        [make_arrival(2, 1, 2)],
        [make_arrival(3, 1, 3)],
    )
    versions = Path(sink.folder("summary")).iterdir()
    assert sorted(int(path.name.partition("-")[0]) for path in versions) == [0, 2]
    assert sink.read_summary(schemas.MONTHLY).first().num_trans == 3


def test_hot_key_appearing_mid_stream_is_split_across_partitions(
    spark, customers, tmp_path, without_broadcast
):
    (tmp_path / "feed").mkdir()
    source = StreamSource(spark, str(tmp_path / "feed"), schemas.ARRIVALS)
    sink = StreamSink(spark, str(tmp_path / "out"), interval="100 milliseconds")
    skewed_batch = to_arrow(
        [make_arrival(n, 1, n) for n in range(32_000)], schemas.ARRIVALS
    )
    pq.write_table(skewed_batch, tmp_path / "landing.parquet", row_group_size=1000)
    settings = {
        "spark.sql.files.maxPartitionBytes": "10k",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        query = arrivals.enrich_arrivals(source, customers, sink)
        try:
            query.processAllAvailable()
            (tmp_path / "feed" / "a.parquet").hardlink_to(tmp_path / "landing.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("out/rows/*/*.parquet")
    ]
    assert sum(rows_per_file) == 32_000 > 2.5 * max(rows_per_file)


def test_quartiles_stay_within_error_bound_under_drift(deliver, customers):
    rng = random.Random(4)
    amount_batches = [
        [rng.gauss(mean, 30) for _ in range(8000)] for mean in (0, 100, -50, 20)
    ]
    arrival_batches = [
        [make_arrival(0, 1, 0, amount) for amount in batch] for batch in amount_batches
    ]
    sink = deliver(
        lambda source, sink: arrivals.track_quartiles(source, customers, sink),
        *arrival_batches,
        [make_arrival(0, 1, 0, NAN, customer=2)],
    )
    amounts_by_region = group_finite_values(
        [("South", NAN), *[("North", amount) for amount in sum(amount_batches, [])]]
    )
    stats = sink.read_summary(schemas.REGION_STATS).collect()
    assert len(stats) == 2
    for row in stats:
        assert_approx_quartiles(
            row, amounts_by_region[row.region], arrivals.STREAM_ACCURACY
        )


def test_alerts_reuse_initial_iqr_fences_after_restart(deliver, table, customers):
    baselines = iter(
        [
            [make_transaction(n, 10.0 + n % 2 * 10) for n in range(8)],
            [make_transaction(0, 1000.0)],
        ]
    )

    def start_query(source, sink):
        baseline_df = table(next(baselines), schemas.TRANSACTIONS)
        return arrivals.alert_on_outliers(source, baseline_df, customers, sink)

    sink = deliver(
        start_query,
        [
            make_arrival(1, 1, 1, 35.0),
            make_arrival(2, 1, 2, 36.0),
            make_arrival(3, 1, 3, 36.0, customer=2),
        ],
        [
            make_arrival(4, 2, 2, 36.0),
            make_arrival(5, 2, 4, -6.0),
            make_arrival(6, 2, 5, 15.0),
        ],
    )
    alerts_df = sink.read_rows(arrivals.ALERTS).select("arrival_id", "outlier_flag")
    assert_rows_equal(alerts_df, [(2, "High"), (4, "High"), (5, "Low")])


def test_load_log_aggregates_file_split_across_batches(deliver):
    # The malformed lines are synthetic test data.
    sink = deliver(
        ingest.ingest_lines,
        [("a", 3, "2,1,2024-01-15,2.5,Card,x"), ("a", 4, ""), ("b", 1, "Header")],
        [("a", 1, "Header"), ("a", 2, "1,1,,4,,"), ("a", 5, "x,1,,100,,")],
        schema=schemas.TEXT_LINES,
    )
    assert_rows_equal(ingest.read_load_log(sink), [("a", 2, 2, 6.5), ("b", 0, 0, None)])
    accepted_df = sink.read_rows(
        schemas.TRANSACTIONS, "transaction_lines/outcome=accepted"
    )
    assert_rows_equal(
        accepted_df,
        [
            make_transaction(2, 2.5, status="x"),
            make_transaction(1, 4.0, 1, None, None, None),
        ],
    )
    quarantined_df = sink.read_rows(
        schemas.TEXT_LINES, "transaction_lines/outcome=quarantine"
    )
    assert_rows_equal(quarantined_df, [("a", 4, ""), ("a", 5, "x,1,,100,,")])


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    sink = StreamSink(spark, str(tmp_path / "out"))
    landing_dir.mkdir()
    for file_name, num_rows in (("a.csv", 500), ("b.csv", 0), ("c.csv", 2)):
        (landing_dir / file_name).write_text(
            "Header\n" + "".join(f"{n},1,,2,,\n" for n in range(num_rows))
        )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            ingest.ingest_files(str(landing_dir), sink).awaitTermination()
    load_log_df = ingest.read_load_log(sink).drop("file_name")
    assert_rows_equal(load_log_df, [(500, 0, 1000.0), (0, 0, None), (2, 0, 4.0)])
    accepted_df = spark.read.parquet(sink.folder("transaction_lines/outcome=accepted"))
    assert (
        accepted_df.filter("line_no = transaction_id + 2").count()
        == accepted_df.count()
        == 502
    )
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("tallyfence-batch-*")
    )


def test_stream_with_trigger_interval_stays_active(spark, customers, tmp_path):
    (tmp_path / "feed").mkdir()
    source = StreamSource(spark, str(tmp_path / "feed"), schemas.ARRIVALS)
    sink = StreamSink(spark, str(tmp_path / "out"), interval="100 milliseconds")
    query = arrivals.summarise_months(source, customers, sink)
    try:
        staged_file = write_parquet_file(
            tmp_path / "landing.parquet", [make_arrival(1, 1, 1)], schemas.ARRIVALS
        )
        (tmp_path / "feed" / "a.parquet").hardlink_to(staged_file)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(
        sink.read_summary(schemas.MONTHLY), [("North", "202401", 1, 1.0, 1.0, 0)]
    )
