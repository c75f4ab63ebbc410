"""Strict parsers for text fields. Malformed input returns null and never raises.

Spark's built-in casts are too lenient for input files: they trim whitespace and accept ``1e3``
or ``2024-1``, so each cast here is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    dayofmonth,
    element_at,
    lit,
    regexp_extract_all,
    replace,
    split,
    upper,
    when,
    year,
)

from tallyfence.functions.cleaning import finite_or_null, zero_pad

# Field formats of input CSV files.
INTEGER = r"-?[0-9]{1,18}"
DECIMAL = INTEGER + r"(?:\.[0-9]+)?"
SCIENTIFIC = r"-?[0-9]\.[0-9]+E-?[0-9]+"
DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# RFC 4180 field content. Possessive quantifiers avoid a stack overflow on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r'[^",]*+'

# Legacy system formats: dates like 05MAR2024, and a dot for a missing value.
MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
LEGACY_DAY = r"[0-9]{2}[A-Za-z]{3}(?!0000)[0-9]{4}"
LEGACY_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
LEGACY_MISSING = "."


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text, including any trailing newline, matches the pattern."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def split_csv_record(line: Column) -> Column:
    """Split a CSV record into fields, or return null if its quoting is malformed.

    Enclosing quotes are removed. Escaped (doubled) quotes are left for :func:`parse_text`.
    """
    field_pattern = f'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
    content_pattern = f'"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'
    fields = regexp_extract_all(concat(line, lit(",")), lit(content_pattern))
    is_well_formed = matches(line, f"{field_pattern}(?:,{field_pattern})*+")
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def parse_text(field: Column) -> Column:
    """Unescape doubled quotes in a field from :func:`split_csv_record`; null if it is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and up to 18 digits as a bigint."""
    return when(matches(text, INTEGER), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse an integer with an optional fractional part as a double."""
    return when(matches(text, DECIMAL), text.try_cast("double"))


def parse_double(text: Column) -> Column:
    """Parse a number in decimal or scientific notation as a double.

    Spark writes very large and very small values in scientific notation, such as ``1.5E7``.
    """
    return when(
        matches(text, f"{DECIMAL}|{SCIENTIFIC}"),
        finite_or_null(text.try_cast("double")),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring anything after a space or ``T``."""
    return when(matches(text, f"{DAY}(?:[ T].*)?"), text.substr(1, 10).try_cast("date"))


def parse_legacy_amount(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double."""
    return when(matches(text, LEGACY_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_legacy_date(text: Column) -> Column:
    """Parse a valid date like ``05MAR2024``; the month name is case-insensitive."""
    month = array_position(lit(list(MONTH_NAMES)), upper(text.substr(3, 3)))
    iso_date = concat_ws(
        "-", text.substr(6, 4), month.cast("string"), text.substr(1, 2)
    )
    return when(matches(text, LEGACY_DAY), iso_date.try_cast("date"))


def format_legacy_date(date: Column) -> Column:
    """Format a date like ``01JAN2024``, regardless of locale and time zone; null becomes a dot."""
    text = concat(
        zero_pad(dayofmonth(date), 2),
        element_at(lit(list(MONTH_NAMES)), F.month(date)),
        zero_pad(year(date), 4),
    )
    return coalesce(text, lit(LEGACY_MISSING))
