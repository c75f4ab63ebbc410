"""Clean transactions and enrich them with customer attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallyfence import schemas
from tallyfence.functions import cleaning
from tallyfence.operators import blocks
from tallyfence.operators.joins import lookup
from tallyfence.operators.labels import lookup_label
from tallyfence.storage import sizes


def with_finite_amounts(transactions: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null."""
    return transactions.withColumn("amount", cleaning.finite_or_null(col("amount")))


def select_finite_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and ``amount`` from the rows with a finite amount."""
    return with_finite_amounts(df.select(*columns, "amount")).dropna(subset=["amount"])


def clean(transactions: DataFrame) -> DataFrame:
    """Add ``status_clean``, ``negative_flag`` and ``year_month`` without dropping rows.

    This transformation is idempotent.
    """
    return with_finite_amounts(transactions).withColumns(
        {
            "status_clean": cleaning.clean_status(col("status")),
            "negative_flag": cleaning.negative_flag(col("amount")),
            "year_month": cleaning.year_month(col("tran_date")),
        }
    )


def enrich(
    transactions: DataFrame, customers: DataFrame, *, reused: Sequence[str] = ()
) -> DataFrame:
    """Add each transaction's ``customer_name``, ``region`` and ``signup_date``.

    The name defaults to ``Unknown_<id>`` and the region to ``Unknown``, both for unmatched
    customers and for null attributes. See :func:`lookup` for ``reused``.

    A customer table that is too large to broadcast is packed into blocks, which fits about three
    times as many customers. Transactions are shuffled only if it still cannot be broadcast.
    """
    join_key = "customer_id"
    lookup_df = customers.select(*schemas.CUSTOMERS.names)
    size = sizes.measure_memory_bytes(lookup_df)
    has_integer_ids = dict(transactions.dtypes).get(join_key) in ("int", "bigint")
    should_pack = has_integer_ids and not sizes.may_broadcast(
        transactions.sparkSession, size
    )
    packed = (
        blocks.pack_into_blocks(lookup_df.drop("region"), join_key)
        if should_pack
        else None
    )
    if packed is None:
        joined_df = lookup(
            transactions, lookup_df, [join_key], reused=reused, table_bytes=size
        )
    else:
        columns = reused or [*transactions.columns, *schemas.CUSTOMER_DETAILS.names]
        regional_df = lookup_label(transactions, lookup_df, join_key, "region")
        joined_df = packed.attach_to(regional_df).select(*columns)
    return with_customer_defaults(joined_df)


def with_customer_defaults(joined_df: DataFrame) -> DataFrame:
    """Fill null customer names with ``Unknown_<id>`` and null regions with ``Unknown``."""
    name = coalesce("customer_name", cleaning.placeholder_name(col("customer_id")))
    return joined_df.withColumns(
        {"customer_name": name, "region": cleaning.null_to_unknown(col("region"))}
    )


def clean_and_enrich(
    transactions: DataFrame, customers: DataFrame, *, reused: bool = False
) -> DataFrame:
    """Enrich and clean transactions, joining first to avoid shuffling derived columns."""
    customer_columns = schemas.CUSTOMER_DETAILS.names
    reused_columns = [*transactions.columns, *customer_columns] if reused else ()
    df = clean(enrich(transactions, customers, reused=reused_columns))
    return df.select(
        *[c for c in df.columns if c not in customer_columns], *customer_columns
    )


def with_region(
    transactions: DataFrame,
    customers: DataFrame,
    *,
    reused: Sequence[str] = (),
    history: DataFrame | None = None,
) -> DataFrame:
    """Add only ``region``, so far more customers can be broadcast than with :func:`enrich`."""
    joined_df = lookup_label(
        transactions, customers, "customer_id", "region", reused=reused, history=history
    )
    return joined_df.withColumn("region", cleaning.null_to_unknown(col("region")))


def filter_by_region(df: DataFrame, region: str) -> DataFrame:
    """Filter rows by a case-insensitive match on ``region``."""
    return df.filter(cleaning.equals_ignoring_case(col("region"), region))
