"""Load raw input data into Parquet tables that the batch job can read."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, find_in_set, lit
from pyspark.sql.types import StringType, StructType

from tallyfence import schemas
from tallyfence.sources import csv_lines, readers
from tallyfence.sources.legacy import LEGACY_COLUMNS, from_legacy
from tallyfence.sources.writers import write_parquet
from tallyfence.storage import files
from tallyfence.storage.parquet import read_parquet
from tallyfence.storage.scratch import store

log = logging.getLogger(__name__)

TRANSACTION_LINES_FOLDER = "transaction_lines"
CUSTOMER_LINES_FOLDER = "customer_lines"
CUSTOMERS_FOLDER = "loaded_customers.parquet"
LEGACY_FOLDER = "legacy_transactions.parquet"


def load_lines(
    lines: DataFrame,
    schema: StructType,
    path: str,
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse CSV lines once, into the folders ``outcome=accepted`` and ``outcome=quarantine``.

    Returns the accepted rows as read from their folder, and warns of rejected lines and unparsable
    fields. Fields stand in the order of the schema, unless a mapping of ``columns``, which may be
    empty, asks for them to be found by each file's header.
    """
    if column_map is None:
        parsed = csv_lines.parse_lines(lines, schema)
    else:
        parsed = csv_lines.parse_lines_by_header(lines, schema, column_map)
    observation = Observation()
    error_metrics = [
        count_if(find_in_set(lit(name), csv_lines.UNPARSABLE) > 0).alias(name)
        for name in schema.names
    ]
    observed = parsed.observe(
        observation, F.count("fault").alias("lines"), *error_metrics
    )
    stored = _publish(observed, path, csv_lines.OUTCOME_COLUMN)
    counts = dict(observation.get)
    if num_rejected := counts.pop("lines"):
        folder = files.join_path(
            path, f"{csv_lines.OUTCOME_COLUMN}={csv_lines.QUARANTINE}"
        )
        log.warning("%d lines were rejected; they are in %s", num_rejected, folder)
    _warn_unparsable_fields(counts)
    return csv_lines.accepted_rows(stored)


def load_table(
    raw_df: DataFrame, schema: StructType, column_map: Mapping[str, str]
) -> DataFrame:
    """Conform an input to ``schema``, parsing string columns once and counting failed casts."""
    selected = readers.select_columns(raw_df, schema.names, column_map)
    columns_to_parse = [
        field.name
        for field, (_, dtype) in zip(schema, selected.dtypes)
        if dtype == "string" and field.dataType != StringType()
    ]
    if not columns_to_parse:
        return readers.conform_to_schema(selected, schema)
    observation = Observation()
    error_metrics = [
        (F.count(name) - F.count(col(name).try_cast(schema[name].dataType))).alias(name)
        for name in columns_to_parse
    ]
    typed = store(
        readers.conform_to_schema(selected.observe(observation, *error_metrics), schema)
    )
    _warn_unparsable_fields(observation.get)
    return typed


def load_transactions(lines: DataFrame, output_base: str) -> DataFrame:
    """Store the accepted lines as typed transactions and quarantine the rest."""
    path = files.join_path(output_base, TRANSACTION_LINES_FOLDER)
    return load_lines(lines, schemas.TRANSACTIONS, path)


def load_customers(lines: DataFrame, output_base: str) -> DataFrame:
    """Store the last accepted record for each customer and quarantine rejected lines."""
    accepted = load_lines(
        lines, schemas.CUSTOMERS, files.join_path(output_base, CUSTOMER_LINES_FOLDER)
    )
    customers = csv_lines.deduplicate_customers(accepted)
    return _publish(customers, files.join_path(output_base, CUSTOMERS_FOLDER))


def load_legacy(
    extract: DataFrame, output_base: str, column_map: Mapping[str, str] = LEGACY_COLUMNS
) -> DataFrame:
    """Store a legacy extract as typed transactions."""
    return _publish(
        from_legacy(extract, column_map), files.join_path(output_base, LEGACY_FOLDER)
    )


def _warn_unparsable_fields(counts: Mapping[str, int]) -> None:
    for name, count in counts.items():
        if count:
            log.warning(
                "%d fields of %s were unparsable and count as missing", count, name
            )


def _publish(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    write_parquet(df, path, *partition_by)
    return read_parquet(df.sparkSession, path, df.schema)
