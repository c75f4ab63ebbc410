"""Convert to and from the legacy system's text formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim
from pyspark.sql.types import DateType

from tallyfence import schemas
from tallyfence.functions import parsing
from tallyfence.functions.cleaning import empty_to_null
from tallyfence.sources.readers import select_columns

# Maps transaction columns to their names in a legacy extract.
LEGACY_COLUMNS = {
    "transaction_id": "tran_no",
    "customer_id": "cust_no",
    "tran_date": "tran_dt",
    "amount": "amt",
    "payment_method": "pay_method",
    "status": "tran_status",
}


def from_legacy(
    extract: DataFrame, column_mapping: Mapping[str, str] = LEGACY_COLUMNS
) -> DataFrame:
    """Convert a legacy extract to the transaction schema.

    ``column_mapping`` maps each transaction column to its name in the extract. Padding is trimmed.
    Empty strings, the missing-value marker (``.``) and unparsable values become null.
    """
    return select_columns(
        extract, schemas.TRANSACTIONS.names, column_mapping
    ).withColumns(
        {
            "transaction_id": col("transaction_id").try_cast("bigint"),
            "customer_id": col("customer_id").try_cast("bigint"),
            "tran_date": parsing.parse_legacy_date(trim("tran_date")),
            "amount": parsing.parse_legacy_amount(trim("amount")),
            "payment_method": empty_to_null(trim("payment_method")),
            "status": empty_to_null(trim("status")),
        }
    )


def with_legacy_dates(df: DataFrame) -> DataFrame:
    """Format every date column as a string like ``01JAN2024``, using ``.`` for nulls."""
    date_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DateType)
    ]
    return df.withColumns(
        {name: parsing.format_legacy_date(col(name)) for name in date_columns}
    )
