"""Generate demo tables of any size on the executors, deterministically across clusters and runs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_sub, lit, rint, when

from tallyfence.functions.draws import RandomDraws
from tallyfence.schemas import COMPLETED, MAIN_REGIONS, PAYMENT_METHODS, REFUNDED
from tallyfence.storage.settings import shuffle_partitions

# Synthetic data parameters: default sizes, seeds, date ranges, and amount and status distributions.
DEFAULT_CUSTOMERS, DEFAULT_TRANSACTIONS = 20, 600
CUSTOMER_SEED, TRANSACTION_SEED = 12345, 98765
FIRST_CUSTOMER_ID = 1000
AS_OF = date(2025, 12, 31)
MAX_SIGNUP_AGE_DAYS = 1095
MAX_TRANSACTION_AGE_DAYS = 730
AMOUNT_MEAN, AMOUNT_DEVIATION = 200, 600
EXTREME_SHARE, EXTREME_FACTOR = 0.01, 10
BLANK_STATUS_SHARE, REFUND_SHARE = 0.02, 0.10

ROWS_PER_TASK = 4_000_000


def make_customers(
    spark: SparkSession,
    count: int = DEFAULT_CUSTOMERS,
    seed: int = CUSTOMER_SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate customers with sequential IDs, uniform over main regions and three signup years."""
    customer_id = col("id")
    draws = RandomDraws(customer_id, seed)
    return _ids(spark, FIRST_CUSTOMER_ID, count).select(
        customer_id.alias("customer_id"),
        concat(lit("Cust_"), customer_id.cast("string")).alias("customer_name"),
        draws.choice("region", MAIN_REGIONS).alias("region"),
        _random_recent_date(draws, as_of, MAX_SIGNUP_AGE_DAYS).alias("signup_date"),
    )


def make_transactions(
    spark: SparkSession,
    count: int = DEFAULT_TRANSACTIONS,
    num_customers: int = DEFAULT_CUSTOMERS,
    seed: int = TRANSACTION_SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate two years of transactions, including negative amounts, outliers and blank statuses.

    To include unmatched customer IDs, set ``num_customers`` above the generated customer count.
    """
    draws = RandomDraws(col("id"), seed)
    cents = rint(draws.normal("amount", AMOUNT_MEAN, AMOUNT_DEVIATION) * 100).cast(
        "bigint"
    )
    outlier_factor = when(
        draws.uniform("extreme") < EXTREME_SHARE, EXTREME_FACTOR
    ).otherwise(1)
    status_draw = draws.uniform("status")
    status = when(status_draw < BLANK_STATUS_SHARE, "").when(
        status_draw >= 1 - REFUND_SHARE, REFUNDED
    )
    return _ids(spark, 1, count).select(
        col("id").alias("transaction_id"),
        (FIRST_CUSTOMER_ID + draws.integer("customer", num_customers)).alias(
            "customer_id"
        ),
        _random_recent_date(draws, as_of, MAX_TRANSACTION_AGE_DAYS).alias("tran_date"),
        (cents * outlier_factor / 100).alias("amount"),
        draws.choice("payment method", PAYMENT_METHODS).alias("payment_method"),
        status.otherwise(COMPLETED).alias("status"),
    )


def _ids(spark: SparkSession, first: int, count: int) -> DataFrame:
    num_partitions = max(shuffle_partitions(spark), count // ROWS_PER_TASK)
    return spark.range(first, first + count, numPartitions=num_partitions)


def _random_recent_date(draws: RandomDraws, as_of: date, max_age_days: int) -> Column:
    return date_sub(lit(as_of), draws.integer("age", max_age_days + 1).cast("int"))
