"""Tests that evaluate the models on held-out arrivals and injected anomalies."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyfence.models import amount_fences, anomalies, refunds
from tallyfence.plans import learning
from tallyfence.plans.tables import load_ledger_and_customers, load
from tallyfence.schemas import CUSTOMERS, PAYMENT_METHODS, TRANSACTIONS
from tests.support import (
    NAN,
    assert_rows_equal,
    make_customer,
    connect_duckdb,
    collect_rows,
    make_transaction,
)


def fetch_scalar(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()[0][0]


def pinball_loss(amounts, q1, q3):
    residuals = {0.25: amounts - q1, 0.75: amounts - q3}
    return sum(
        np.maximum(alpha * residual, (alpha - 1) * residual).sum()
        for alpha, residual in residuals.items()
    )


def test_predicted_quartiles_outperform_global_baseline(spark, sample_dir):
    scored_df = learning.learned_amount_fences(spark, sample_dir).dropna(
        subset=["amount"]
    )
    amounts, q1, q3 = np.array(collect_rows(scored_df.select("amount", "q1", "q3"))).T
    global_quartiles = fetch_scalar(
        sample_dir,
        "SELECT quantile_disc(amount, [0.25, 0.75]) FROM txns WHERE isfinite(amount)",
    )
    assert np.mean(amounts <= q1) == pytest.approx(0.25, abs=0.08)
    assert np.mean(amounts <= q3) == pytest.approx(0.75, abs=0.08)
    assert pinball_loss(amounts, q1, q3) <= 0.93 * pinball_loss(
        amounts, *global_quartiles
    )


def test_refund_probabilities_outperform_base_rate(spark, sample_dir):
    scored_df = learning.predict_unknown_status(spark, sample_dir).filter(
        "status_clean <> 'Unknown'"
    )
    evaluation_df = scored_df.select(
        col("status_clean") == "Refunded", "refund_probability"
    )
    y_true, y_prob = np.array(collect_rows(evaluation_df), dtype=float).T
    labelled_sql = "txns WHERE status IN ('Completed', 'Refunded')"
    base_rate = fetch_scalar(
        sample_dir, f"SELECT avg((status = 'Refunded')::INT) FROM {labelled_sql}"
    )
    assert np.mean((y_true - y_prob) ** 2) <= 0.85 * np.mean((y_true - base_rate) ** 2)


def test_saved_model_predicts_finite_quartiles_without_target_leakage(
    spark, awkward_dir, tmp_path
):
    ledger_df, customers_df = load_ledger_and_customers(spark, awkward_dir)
    arrivals_df = load(spark, awkward_dir, "txn_arrivals")
    amount_fences.train(ledger_df, customers_df, str(tmp_path))

    def predict(df):
        scored_df = amount_fences.score(spark, str(tmp_path), df, customers_df)
        return collect_rows(scored_df.select("arrival_id", "q1", "q3"))

    predictions = predict(arrivals_df)
    assert len(predictions) == arrivals_df.count()
    assert all(-np.inf < q1 <= q3 < np.inf for _, q1, q3 in predictions)
    assert_rows_equal(
        predict(arrivals_df.withColumns({"amount": lit(NAN), "status": lit("")})),
        predictions,
    )


def test_only_unknown_statuses_are_imputed(spark, table, tmp_path, either_join):
    train_rows = [make_transaction(n, -50.0, status="Refunded") for n in range(100)]
    train_rows += [make_transaction(n, 50.0) for n in range(300)] + [
        make_transaction(0, 50.0, status="refunded")
    ] * 900
    customers_df = table([make_customer(1)], CUSTOMERS)
    refunds.train(table(train_rows, TRANSACTIONS), customers_df, str(tmp_path))
    test_rows = [
        make_transaction(1, -50.0, status=None),
        make_transaction(2, -50.0),
        make_transaction(3, 50.0, status=""),
    ]
    test_rows += [make_transaction(4, NAN, None, None, "Barter", None)]
    scored_df = refunds.score(
        spark, str(tmp_path), table(test_rows, TRANSACTIONS), customers_df
    )
    rows = scored_df.orderBy("transaction_id").collect()
    assert [row.status_filled for row in rows] == ["Refunded"] + ["Completed"] * 3
    assert rows[0].refund_probability == rows[1].refund_probability > 0.9
    assert all(0 < row.refund_probability < 1 for row in rows)


@pytest.mark.parametrize("model", [amount_fences, refunds])
def test_model_trained_on_empty_data_returns_predictions(spark, table, tmp_path, model):
    empty_customers_df = table([], CUSTOMERS)
    test_df = table([make_transaction(1)], TRANSACTIONS)
    with pytest.raises(FileNotFoundError):
        model.score(spark, str(tmp_path), test_df, empty_customers_df)
    model.train(table([], TRANSACTIONS), empty_customers_df, str(tmp_path))
    assert (
        None
        not in model.score(spark, str(tmp_path), test_df, empty_customers_df).first()
    )


def test_injected_anomalies_rank_first(table):
    rng = random.Random(6)

    def generate_transactions(
        customer_id, log_mean=4.0, refund_rate=0.1, methods=PAYMENT_METHODS, num_rows=40
    ):
        for _ in range(num_rows):
            status = "Refunded" if rng.random() < refund_rate else "Completed"
            amount = rng.lognormvariate(log_mean, 0.5)
            yield make_transaction(
                0, amount, customer_id, method=rng.choice(methods), status=status
            )

    transactions = [
        row for customer_id in range(150) for row in generate_transactions(customer_id)
    ]
    transactions += [
        *generate_transactions(201, log_mean=8.0),
        *generate_transactions(202, refund_rate=0.9),
    ]
    transactions += [
        *generate_transactions(203, methods=["Cash"]),
        *generate_transactions(204, refund_rate=1.0, num_rows=1),
    ]
    transactions += [
        make_transaction(0, NAN, 205, None, None, None),
        make_transaction(0, customer=None),
    ]
    customers_df = table(
        [make_customer(customer_id) for customer_id in range(204)], CUSTOMERS
    )
    scores_df = anomalies.score_customers(
        table(transactions, TRANSACTIONS), customers_df
    )
    ranked_rows = scores_df.orderBy("anomaly_rank").collect()
    assert [row.anomaly_rank for row in ranked_rows] == list(range(1, 156))
    assert all(np.isfinite(row.anomaly_score) for row in ranked_rows)
    assert {row.customer_id: row.main_reason for row in ranked_rows[:3]} == {
        201: "high amount_level",
        202: "high refund_share",
        203: "high cash_share",
    }
