"""Read CSV and Parquet inputs, and this library's own exports, from paths or URIs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
)
from pyspark.sql.types import StringType, StructType

from tallyfence.operators.joins import join_group_summary
from tallyfence.schemas import CSV_HEADERS, build_schema
from tallyfence.sources.writers import CSV_DIALECT, REGION_TEXT, region_folder
from tallyfence.storage import files
from tallyfence.storage.parquet import read_parquet
from tallyfence.storage.scratch import snapshot, store

PARQUET, CSV = "parquet", "csv"

# File extensions and Parquet magic bytes used for format detection.
FORMAT_BY_EXTENSION = {".parquet": PARQUET, ".parq": PARQUET, ".csv": CSV}
PARQUET_MAGIC = b"PAR1"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class UnclosedQuoteError(ValueError):
    """Raised when an unclosed quote in a CSV file would merge later records into one field."""


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect the format from the extension (case-insensitive), falling back to magic bytes."""
    for extension, file_format in FORMAT_BY_EXTENSION.items():
        if path.rstrip("/").lower().endswith(extension):
            return file_format
    return (
        PARQUET
        if files.read_first_bytes(spark, path, len(PARQUET_MAGIC)) == PARQUET_MAGIC
        else CSV
    )


def read_any(
    spark: SparkSession,
    path: str,
    *,
    file_format: str | None = None,
    infer_types: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read Parquet, or CSV with a header, without a predefined schema.

    Each CSV line is one record unless ``multi_line`` allows quoted fields to span lines. That
    option adds a pass to validate quotes and limits each file to one task. In both modes, a record
    with the wrong field count fails any scan that needs those fields; records are never dropped.
    CSV schema inference also adds a pass; without it, all columns are strings.
    """
    file_format = file_format or detect_format(spark, path)
    if file_format == PARQUET:
        return spark.read.parquet(path)
    if file_format != CSV:
        raise ValueError(f"Unknown format {file_format!r}; choose {PARQUET} or {CSV}")
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST")
    if multi_line:
        _require_closed_quotes(spark, path)
        reader = reader.options(multiLine=True, unescapedQuoteHandling="RAISE_ERROR")
    return reader.csv(path, inferSchema=infer_types)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Mapping[str, str] | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read a path with :func:`read_any` and cast it to ``schema``; failed casts become null.

    See :func:`select_columns` for the ``columns`` mapping.
    """
    return conform_to_schema(
        read_any(spark, path, infer_types=False, multi_line=multi_line), schema, columns
    )


def conform_to_schema(
    raw_df: DataFrame, schema: StructType, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, rename and cast columns to match ``schema``; see :func:`select_columns`."""
    selected_df = select_columns(raw_df, schema.names, columns)
    return selected_df.select(
        *[col(field.name).try_cast(field.dataType) for field in schema]
    )


def select_columns(
    raw_df: DataFrame, names: list[str], columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the named columns, or raise an error listing all missing ones.

    ``columns`` maps target names to source column names. Unmapped columns match either the
    library's name or its CSV header. Matching is case-insensitive.
    """
    columns = columns or {}
    source_columns = {column.lower(): column for column in raw_df.columns}
    selected, missing = [], []
    for name in names:
        aliases = column_aliases(name, columns)
        matches = [
            source_columns[alias.lower()]
            for alias in aliases
            if alias.lower() in source_columns
        ]
        if matches:
            selected.append(col("`" + matches[0].replace("`", "``") + "`").alias(name))
        else:
            missing.append(aliases[0])
    if missing:
        raise MissingColumnsError(
            f"Missing columns {missing}; the input has {raw_df.columns}"
        )
    return raw_df.select(*selected)


def column_aliases(name: str, columns: Mapping[str, str]) -> list[str]:
    """Return the accepted source names for a column; ``columns`` overrides the defaults."""
    return [columns[name]] if name in columns else [name, CSV_HEADERS.get(name, name)]


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output. Empty strings become null; other values round-trip."""
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_json_lines` output."""
    return spark.read.json(path, schema, mode="FAILFAST")


def read_by_region(
    spark: SparkSession, path: str, schema: StructType, region: str | None = None
) -> DataFrame:
    """Read :func:`write_by_region` output, optionally pruned to one exact ``region`` partition.

    An empty region is read back as null.
    """
    df = read_parquet(spark, path, build_schema(schema, **{REGION_TEXT: StringType()}))
    if region is not None:
        df = df.filter(col("region").eqNullSafe(region_folder(lit(region))))
    return df.withColumn("region", coalesce(REGION_TEXT, "region")).drop(REGION_TEXT)


def with_file_positions(df: DataFrame, position_col: str = "row_no") -> DataFrame:
    """Add ``file_name`` and a 1-based ``position_col`` to a direct file scan.

    ``line_no`` numbers rows within each file; ``row_no`` numbers them across files in name order.
    """
    return number_by_block(with_file_blocks(df), position_col)


def with_file_blocks(df: DataFrame) -> DataFrame:
    """Add the file path and block offset for :func:`number_by_block`; supports file streams."""
    return df.select(
        "*",
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_block"),
    )


def number_by_block(
    df: DataFrame, position_col: str, scratch_dir: str | None = None
) -> DataFrame:
    """Number the rows from :func:`with_file_blocks`, which must still be in scan order.

    Each task numbers its own blocks, so only block counts need a cumulative sum. The scan is
    materialized, in ``scratch_dir`` if given, because a rescan might split the files differently.
    """
    block_keys = ["file_name", "_block"]
    scanned_df = store(
        df.withColumn("_serial", monotonically_increasing_id()), scratch_dir
    )
    blocks_df = scanned_df.groupBy(*block_keys).agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    window = Window.partitionBy(
        *{"line_no": ["file_name"], "row_no": []}[position_col]
    ).orderBy(*block_keys)
    offsets_df = blocks_df.select(
        *block_keys, (F.sum("size").over(window) - col("last")).alias("_shift")
    )
    position = (col("_shift") + col("_serial")).alias(position_col)
    return (
        join_group_summary(scanned_df, snapshot(offsets_df), block_keys)
        .select(*df.columns, position)
        .drop("_block")
    )


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` to a direct Parquet scan, ordered by file path and row index."""
    indexed_df = df.select("*", "_metadata.file_path", "_metadata.row_index")
    counts_df = indexed_df.groupBy("file_path").count()
    first_row_no = F.sum("count").over(Window.orderBy("file_path")) - col("count") + 1
    file_offsets = snapshot(counts_df.select("file_path", first_row_no.alias("_first")))
    joined_df = join_group_summary(indexed_df, file_offsets, ["file_path"])
    return joined_df.select(
        *df.columns, (col("_first") + col("row_index")).alias("row_no")
    )


def _require_closed_quotes(spark: SparkSession, path: str) -> None:
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    counts_df = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.sum(quote_count).alias("n"))
    )
    if unbalanced := counts_df.filter(col("n") % 2 == 1).first():
        raise UnclosedQuoteError(f"A quote is never closed in {unbalanced.file_path}")
