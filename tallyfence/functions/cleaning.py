"""Cleaning rules that standardise transaction values and fill in defaults for unknown customers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, lpad, month, upper, when, year

from tallyfence.schemas import UNKNOWN, VALID_STATUSES


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null.

    A single NaN would otherwise propagate to every total of its group and be flagged as a high
    outlier, because Spark orders NaN above infinity.
    """
    number = number.cast("double")
    return when(F.abs(number) < float("inf"), number)


def clean_status(status: Column) -> Column:
    """Return the status if it exactly matches a valid status, otherwise Unknown."""
    return when(status.isin(*VALID_STATUSES), status).otherwise(UNKNOWN)


def negative_flag(amount: Column) -> Column:
    """Return 1 for a negative amount and 0 otherwise, including for null."""
    return (amount < 0).eqNullSafe(True).cast("int")


def year_month(date: Column) -> Column:
    """Format a date as ``yyyyMM`` without a time zone conversion."""
    return format_month(month_number(date))


def month_number(date: Column) -> Column:
    """Return a date's month as an integer like 202401, a cheaper grouping key than a string."""
    return year(date) * 100 + month(date)


def format_month(month_key: Column) -> Column:
    """Format a :func:`month_number` as ``yyyyMM``."""
    return zero_pad(month_key, 6)


def zero_pad(number: Column, width: int) -> Column:
    """Zero-pad an integer to at least ``width`` digits; plain ``lpad`` truncates longer values."""
    text = number.cast("string")
    return when(number.between(0, 10 ** (width - 1)), lpad(text, width, "0")).otherwise(
        text
    )


def placeholder_name(customer_id: Column) -> Column:
    """Return a placeholder for a missing customer name, or null if the id is null."""
    return concat(lit(f"{UNKNOWN}_"), customer_id.cast("string"))


def null_to_unknown(region: Column) -> Column:
    """Replace null with Unknown, leaving other values, including empty strings, unchanged."""
    return coalesce(region, lit(UNKNOWN))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def equals_ignoring_case(text: Column, expected: str) -> Column:
    """Return whether the strings are equal after Unicode upper-casing, without trimming."""
    return upper(text) == upper(lit(expected))


def is_one_of(text: Column, values: tuple[str, ...]) -> Column:
    """Return whether the text exactly matches one of ``values``; false for null input."""
    return text.isin(*values).eqNullSafe(True)
