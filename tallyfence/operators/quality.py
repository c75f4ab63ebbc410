"""Data quality checks for the input assumptions that the summaries and outlier flags rely on."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    trim,
    upper,
)

from tallyfence import schemas
from tallyfence.functions import cleaning
from tallyfence.operators.id_sets import count_ids, find_duplicate_candidates
from tallyfence.operators.joins import lookup
from tallyfence.operators.transactions import with_finite_amounts


def run_input_checks(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Validate the raw inputs and return one row per check with its failing row count."""
    customer_id = col("customer_id")
    amount = col("amount")
    signups = customers.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date"), lit(True).alias("listed")
    )
    ledger_checks = {
        "null_customer_id": customer_id.isNull(),
        "null_date": col("tran_date").isNull(),
        "null_amount": amount.isNull(),
        "non_finite_amount": amount.isNotNull()
        & cleaning.finite_or_null(amount).isNull(),
        "invalid_status": ~cleaning.is_one_of(col("status"), schemas.VALID_STATUSES),
        "invalid_payment_method": ~cleaning.is_one_of(
            col("payment_method"), schemas.PAYMENT_METHODS
        ),
    }
    lookup_checks = {
        "orphan_customer_id": customer_id.isNotNull() & col("listed").isNull(),
        "before_signup": col("tran_date") < col("signup_date"),
    }
    customer_checks = {
        "missing_name": cleaning.empty_to_null(col("customer_name")).isNull(),
        "missing_region": cleaning.empty_to_null(col("region")).isNull(),
    }
    with_signups = lookup(
        transactions.select("customer_id", "tran_date"), signups, ["customer_id"]
    )
    results = [
        _count_duplicates(customers, "customer_id"),
        _count_failures(customers, customer_checks),
        _count_duplicates(transactions, "transaction_id"),
        _count_failures(transactions, ledger_checks),
        _count_failures(with_signups, lookup_checks),
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("failing_rows") == 0
    )


def ledger_totals(transactions: DataFrame) -> DataFrame:
    """Return one row of control totals for verifying that a ledger copy is complete."""
    return with_finite_amounts(transactions).agg(
        count("*").alias("num_rows"),
        F.min("tran_date").alias("first_date"),
        F.max("tran_date").alias("last_date"),
        F.sum("amount").alias("total_amt"),
        count_if(col("status") == schemas.COMPLETED).alias("completed_rows"),
    )


def value_domains(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count each distinct status, payment method and region, and mark whether it is expected."""
    expected_values = {
        "status": (*schemas.VALID_STATUSES, ""),
        "payment_method": schemas.PAYMENT_METHODS,
    }
    return _value_counts(transactions, expected_values).unionByName(
        _value_counts(customers, {"region": schemas.MAIN_REGIONS})
    )


def find_orphan_customer_ids(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the customer ids, including null, found in transactions but not in customers."""
    activity = (
        with_finite_amounts(transactions)
        .groupBy("customer_id")
        .agg(
            cleaning.placeholder_name(col("customer_id")).alias("customer_name"),
            count("*").alias("num_trans"),
            F.sum("amount").alias("total_amt"),
            F.min("tran_date").alias("first_date"),
            F.max("tran_date").alias("last_date"),
        )
    )
    return activity.join(customers.select("customer_id"), "customer_id", "anti")


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Return duplicate transaction ids; ``num_versions`` is 1 if the rows are exact duplicates."""
    candidates = find_duplicate_candidates(transactions, "transaction_id")
    versions = (
        with_finite_amounts(candidates).groupBy(*schemas.TRANSACTIONS.names).count()
    )
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("count").alias("num_rows"),
        count("*").alias("num_versions"),
        F.min("amount").alias("min_amt"),
        F.max("amount").alias("max_amt"),
    )
    return per_id.filter(col("num_rows") > 1)


def measure_lookup_fanout(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the extra rows and amount each duplicate customer id would add in the lookup join.

    Both sides are aggregated before the join, so the fan-out is never materialised.
    """
    customer_counts = customers.groupBy("customer_id").agg(
        count("*").alias("num_lines"),
        count_distinct(cleaning.null_to_unknown(col("region"))).alias("num_regions"),
    )
    activity = transactions.groupBy("customer_id").agg(
        count("*").alias("booked"), F.sum("amount").alias("total_amt")
    )
    num_duplicates = col("num_lines") - 1
    num_trans = coalesce("booked", lit(0))
    return (
        customer_counts.filter(num_duplicates > 0)
        .join(activity, "customer_id", "left")
        .select(
            *customer_counts.columns,
            num_trans.alias("num_trans"),
            (num_duplicates * num_trans).alias("extra_rows"),
            (num_duplicates * col("total_amt")).alias("extra_amt"),
        )
    )


def region_spellings(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """List each region spelling with the number of variants equal after trim and upper-casing."""
    activity = transactions.groupBy("customer_id").count()
    spellings = (
        customers.dropna(subset=["region"])
        .join(activity, "customer_id", "left")
        .groupBy("region")
        .agg(
            upper(trim("region")).alias("plain_region"),
            count("*").alias("num_customers"),
            coalesce(F.sum("count"), lit(0)).alias("num_trans"),
        )
    )
    num_spellings = (
        count("*").over(Window.partitionBy("plain_region")).alias("num_spellings")
    )
    return spellings.select(
        "region", "plain_region", num_spellings, "num_customers", "num_trans"
    )


def find_heavy_hitters(
    df: DataFrame, key: str, inverse_support: int = 100
) -> DataFrame:
    """Return keys with at least ``1 / inverse_support`` of all rows, without a full shuffle.

    A Misra-Gries summary yields at most ``2 * inverse_support`` candidates with no false negatives,
    regardless of row order. A second pass counts only the candidates, so the counts are exact.
    """
    keys_df = df.select(key)
    candidates = keys_df.freqItems([key], support=0.5 / inverse_support).first()[0]
    total_rows = lit(df.count()).cast("bigint")
    return (
        keys_df.filter(
            col(key).isin([value for value in candidates if value is not None])
        )
        .groupBy(key)
        .agg(count("*").alias("est_rows"), total_rows.alias("total_rows"))
        .filter(col("est_rows") * inverse_support >= col("total_rows"))
    )


def _count_duplicates(df: DataFrame, key: str) -> DataFrame:
    return count_ids(df, key).select(
        lit(f"repeated_{key}").alias("check_name"),
        col("num_rows").alias("checked_rows"),
        (col("num_rows") - col("num_ids")).alias("failing_rows"),
    )


def _count_failures(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    count_exprs = [
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    wide_df = df.agg(count("*").alias("checked_rows"), *count_exprs)
    return wide_df.unpivot(
        "checked_rows", list(failure_conditions), "check_name", "failing_rows"
    )


def _value_counts(
    df: DataFrame, expected_values: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    value_structs = [
        struct(
            lit(column).alias("column_name"),
            col(column).alias("column_value"),
            cleaning.is_one_of(col(column), values).alias("is_usual"),
        )
        for column, values in expected_values.items()
    ]
    combinations = df.groupBy(*expected_values).count()
    return (
        combinations.select(inline(array(*value_structs)), "count")
        .groupBy("column_name", "column_value")
        .agg(F.sum("count").alias("num_rows"), bool_and("is_usual").alias("is_usual"))
    )
