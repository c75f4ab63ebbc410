"""Parse raw CSV lines into typed rows, rejected records and error reports.

The input is a table of ``file_name``, ``line_no`` and ``line_text`` in which line 1 of each file
is its header. Lines are parsed independently, so an unclosed quote cannot corrupt subsequent lines
and each error can be reported with its file name and line number.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    element_at,
    explode,
    forall,
    inline,
    lit,
    lower,
    max_by,
    nullifzero,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from tallyfence import schemas
from tallyfence.functions import parsing
from tallyfence.operators.joins import join_group_summary
from tallyfence.sources import readers
from tallyfence.storage.scratch import snapshot

log = logging.getLogger(__name__)

POSITION_COLUMNS = ("file_name", "line_no")

# The parse outcome column and its possible values.
OUTCOME_COLUMN = "outcome"
HEADER = "header"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"

# The column listing an accepted line's non-empty fields that failed to parse.
UNPARSABLE = "unparsable"

MALFORMED = "malformed"
FIELD_ERROR_CODES = {
    "transaction_id": "bad_transaction_id",
    "customer_id": "bad_customer_id",
    "tran_date": "bad_date",
    "signup_date": "bad_date",
    "amount": "bad_amount",
}

# Candidate types for schema inference, ordered from narrowest to widest within each family.
NUMBER_TYPES = ("int", "bigint", "double")
TIME_TYPES = ("date", "timestamp")
INFERRED_TYPES = (*NUMBER_TYPES, *TIME_TYPES, "string")

_Parsers = Mapping[DataType, Callable[[Column], Column]]
_PARSERS: _Parsers = {
    LongType(): parsing.parse_integer,
    DoubleType(): parsing.parse_amount,
    DateType(): parsing.parse_date,
    StringType(): parsing.parse_text,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a Parquet table or from text files, which tasks read block by block."""
    if readers.detect_format(spark, path) == readers.PARQUET:
        return readers.read_table(spark, path, schemas.TEXT_LINES)
    lines = readers.with_file_positions(spark.read.text(path), "line_no")
    return lines.select(*POSITION_COLUMNS, col("value").alias("line_text"))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line and add its ``outcome``. The schema's first column must be an integer ID.

    A data line is accepted if it has valid quoting, the expected number of fields and an ID.
    Any other empty or unparsable field becomes null; whitespace is not trimmed. The remaining data
    lines are quarantined with their original ``line_text`` and an error code in ``fault``.
    """
    return _with_parse_outcome(
        _parse_fields(_split_fields(lines, len(schema)), schema), schema
    )


def parse_lines_by_header(
    lines: DataFrame,
    schema: StructType,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse like :func:`parse_lines`, locating columns by header and ignoring extra columns.

    See :func:`readers.select_columns` for ``column_mapping``. Raises ``MissingColumnsError`` if no
    header contains all required columns. Otherwise, files with an incomplete header fall back to
    the most common layout and a warning is logged.
    """
    lines_with_layout = _with_layouts(lines, schema.names, column_mapping or {})
    split_lines = _split_fields(lines_with_layout, col("layout.width"))
    selected_fields = transform("layout.places", lambda pos: element_at("fields", pos))
    reordered = split_lines.withColumn(
        "fields", when(col("fields").isNotNull(), selected_fields)
    )
    parsers = {**_PARSERS, DoubleType(): parsing.parse_double}
    return _with_parse_outcome(_parse_fields(reordered, schema, parsers), schema)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return accepted rows from :func:`parse_lines` with their file position; keep duplicates."""
    return parsed.filter(col(OUTCOME_COLUMN) == ACCEPTED).drop(
        "line_text", "fault", UNPARSABLE, OUTCOME_COLUMN
    )


def build_load_log(parsed: DataFrame) -> DataFrame:
    """Count accepted and rejected transaction lines and sum the accepted amounts per file."""
    is_accepted = col(OUTCOME_COLUMN) == ACCEPTED
    return parsed.groupBy("file_name").agg(
        count_if(is_accepted).alias("num_accepted"),
        count_if(col(OUTCOME_COLUMN) == QUARANTINE).alias("num_rejected"),
        F.sum(when(is_accepted, col("amount"))).alias("total_amt"),
    )


def list_parse_errors(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per malformed data line and per unparsable field, with the offending text."""

    def build_error(code: str, condition: Column, text: Column) -> Column:
        return when(condition, struct(lit(code).alias("fault"), text.alias("bad_text")))

    error_exprs = [build_error(MALFORMED, col("fields").isNull(), col("line_text"))]
    for index, name in enumerate(schema.names):
        if name in FIELD_ERROR_CODES:
            field = col("fields")[index]
            should_parse = field != "" if index else field.isNotNull()
            error_exprs.append(
                build_error(
                    FIELD_ERROR_CODES[name], should_parse & col(name).isNull(), field
                )
            )
    parsed = _parse_fields(_split_fields(_drop_headers(lines), len(schema)), schema)
    errors = parsed.select(*POSITION_COLUMNS, inline(array(*error_exprs))).dropna(
        subset=["fault"]
    )
    field_text = when(col("fault") != MALFORMED, parsing.parse_text(col("bad_text")))
    return errors.withColumn("bad_text", coalesce(field_text, "bad_text"))


def deduplicate_customers(accepted: DataFrame) -> DataFrame:
    """Keep each customer's last record by file name and line number, with a ``num_lines`` count."""
    detail_columns = schemas.CUSTOMER_DETAILS.names
    latest_records = accepted.groupBy("customer_id").agg(
        max_by(struct(*detail_columns), struct(*POSITION_COLUMNS)).alias("last"),
        count("*").alias("num_lines"),
    )
    return latest_records.select("customer_id", "last.*", "num_lines")


def infer_types(lines: DataFrame, num_fields: int) -> DataFrame:
    """Infer the narrowest type per file and column from lines with ``num_fields`` valid fields."""
    split_lines = _split_fields(_drop_headers(lines), num_fields)
    fields = split_lines.select(
        "file_name", posexplode("fields").alias("place", "text")
    )
    field_types = fields.withColumn("kind", _narrowest_type(col("text")))
    narrowest, widest = F.min("kind"), F.max("kind")
    is_compatible = (widest < len(NUMBER_TYPES)) | (narrowest >= len(NUMBER_TYPES))
    inferred_type = when(is_compatible, lit(list(INFERRED_TYPES))[widest]).otherwise(
        "string"
    )
    return field_types.groupBy("file_name", (col("place") + 1).alias("column_no")).agg(
        inferred_type.alias("inferred_type"), count("kind").alias("num_values")
    )


def _drop_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") != 1)


def _with_layouts(
    lines: DataFrame, column_names: list[str], column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add each file's ``layout``: its field count (``width``) and column positions (``places``)."""
    header_fields = parsing.split_csv_record(lower("line_text"))

    def find_position(name: str) -> Column:
        aliases = readers.column_aliases(name, column_mapping)
        alias_positions = [
            array_position(header_fields, alias.lower()) for alias in aliases
        ]
        return coalesce(*map(nullifzero, alias_positions)).cast("int")

    positions = array(*map(find_position, column_names)).alias("places")
    num_fields = size(header_fields).alias("width")
    has_all_columns = forall("places", lambda pos: pos.isNotNull())
    headers = lines.filter(col("line_no") == 1).select(
        "file_name", "line_text", positions, num_fields
    )
    layouts = snapshot(
        headers.withColumn("layout", when(has_all_columns, struct("places", "width"))),
        num_whole=count("layout"),
        example=F.min(when(col("layout").isNull(), col("line_text"))),
    )
    lines_with_layout = join_group_summary(
        lines,
        layouts.derive(layouts.table.select("file_name", "layout")),
        POSITION_COLUMNS[:1],
    )
    if layouts.metrics["num_whole"] == layouts.num_rows:
        return lines_with_layout
    invalid_header = layouts.metrics["example"]
    if not layouts.metrics["num_whole"]:
        raise readers.MissingColumnsError(
            f"No header names all of {column_names}; one is {invalid_header!r}"
        )
    log.warning(
        "Files with a header such as %r are read like the others", invalid_header
    )
    layout_counts = (
        layouts.table.dropna(subset=["layout"]).groupBy("places", "width").count()
    )
    most_common = layout_counts.orderBy(desc("count"), "places", "width").first()
    fallback_layout = struct(
        lit(most_common.places).alias("places"), lit(most_common.width).alias("width")
    )
    return lines_with_layout.withColumn("layout", coalesce("layout", fallback_layout))


def _with_parse_outcome(parsed: DataFrame, schema: StructType) -> DataFrame:
    is_header = col("line_no") == 1
    has_id = col(schema.names[0]).isNotNull()
    is_rejected = ~is_header & ~has_id
    error_code = when(col("fields").isNull(), MALFORMED).otherwise(
        FIELD_ERROR_CODES[schema.names[0]]
    )
    unparsable_fields = [
        when((col("fields")[index] != "") & col(name).isNull(), name)
        for index, name in enumerate(schema.names)
    ]
    return parsed.select(
        *POSITION_COLUMNS,
        *schema.names,
        when(is_rejected, col("line_text")).alias("line_text"),
        when(is_rejected, error_code).alias("fault"),
        when(~is_header & has_id, concat_ws(",", *unparsable_fields)).alias(UNPARSABLE),
        when(is_header, HEADER)
        .when(has_id, ACCEPTED)
        .otherwise(QUARANTINE)
        .alias(OUTCOME_COLUMN),
    )


def _parse_fields(
    split_lines: DataFrame, schema: StructType, parsers: _Parsers = _PARSERS
) -> DataFrame:
    parsed_columns = [
        parsers[field.dataType](col("fields")[index]).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return split_lines.select("*", *parsed_columns)


def _split_fields(lines: DataFrame, num_fields: int | Column) -> DataFrame:
    """Split each line into a ``fields`` array, which is null for malformed lines."""
    # Use a generator to split only once; Spark would inline a plain expression into later filters.
    split_once = explode(array(parsing.split_csv_record(col("line_text"))))
    split_lines = lines.withColumn("fields", split_once)
    return split_lines.withColumn(
        "fields", when(array_size("fields") == num_fields, col("fields"))
    )


def _narrowest_type(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type for ``text``, or null if empty."""
    type_index = INFERRED_TYPES.index
    fits_int = text.try_cast("bigint").between(-(2**31), 2**31 - 1)
    integer_type = when(fits_int, type_index("int")).otherwise(type_index("bigint"))
    datetime_type = when(text.contains(":"), type_index("timestamp")).otherwise(
        type_index("date")
    )
    is_datetime = parsing.matches(text, f"{parsing.DAY}(?:[ T]{parsing.TIME_OF_DAY})?")
    is_valid_date = text.substr(1, 10).try_cast("date").isNotNull()
    # Run cheap checks first so that most fields are tested against at most one regex.
    return (
        when(text == "", None)
        .when(text == "NaN", type_index("double"))
        .when(text.substr(1, 1) > "9", type_index("string"))
        .when((text.substr(5, 1) == "-") & is_datetime & is_valid_date, datetime_type)
        .when(parsing.matches(text, parsing.INTEGER), integer_type)
        .when(parsing.matches(text, parsing.DECIMAL), type_index("double"))
        .otherwise(type_index("string"))
    )
