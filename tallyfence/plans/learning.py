"""Train models on the ledger and score incoming transactions and customers."""

from pyspark.sql import DataFrame, SparkSession

from tallyfence.models import amount_fences, anomalies, refunds
from tallyfence.plans.tables import load_ledger_and_customers, load, output_folder
from tallyfence.storage import files


def learned_amount_fences(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Train and save the amount model, then flag incoming transactions using predicted fences."""
    ledger, customers = load_ledger_and_customers(spark, data_dir)
    model_path = files.join_path(output_folder(spark, output_base), "amount_model")
    amount_fences.train(ledger, customers, model_path)
    incoming_df = load(spark, data_dir, "txn_arrivals")
    scored_df = amount_fences.score(spark, model_path, incoming_df, customers)
    return scored_df.select("arrival_id", "amount", "q1", "q3", "outlier_flag")


def predict_unknown_status(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Train and save the refund model, then impute Unknown statuses of incoming transactions."""
    ledger, customers = load_ledger_and_customers(spark, data_dir)
    model_path = files.join_path(output_folder(spark, output_base), "refund_model")
    refunds.train(ledger, customers, model_path)
    scored_df = refunds.score(
        spark, model_path, load(spark, data_dir, "txn_arrivals"), customers
    )
    return scored_df.select(
        "arrival_id", "status_clean", "refund_probability", "status_filled"
    )


def customer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by a combined anomaly score over amounts, refunds and payment methods."""
    return anomalies.score_customers(*load_ledger_and_customers(spark, data_dir))
