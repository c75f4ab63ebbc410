"""Write DataFrames as CSV, JSON Lines or Parquet.

Every writer overwrites its entire target directory and returns the number of rows written.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    regexp_count,
    sha2,
    spark_partition_id,
    when,
)

from tallyfence.functions.cleaning import empty_to_null
from tallyfence.operators.ordering import sort_into_balanced_ranges
from tallyfence.schemas import CSV_HEADERS
from tallyfence.storage.parquet import COMPRESSION
from tallyfence.storage.settings import shuffle_partitions

log = logging.getLogger(__name__)

# RFC 4180: a header line, and quotes that are doubled rather than escaped with a backslash.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each), so limit their size.
ROWS_PER_FILE = 600_000

# Spark zero-pads part file numbers to five digits; a sixth would break lexicographic order.
MAX_SORTED_PARTITIONS = 100_000

# The file system's name length limit, and the characters that Spark percent-encodes as three bytes
# each in partition paths.
MAX_FOLDER_NAME_BYTES = 255
_ESCAPED_IN_FOLDERS = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""

# Column that preserves the original region when it is not a valid partition value.
REGION_TEXT = "region_text"

# Strings that file systems reject, that Spark reads as null, or that make it skip a directory.
_RESERVED_TEXTS = ("\0", "__HIVE_DEFAULT_PARTITION__", "._COPYING_")


def sort_for_write(
    rows: DataFrame,
    order: Sequence[Column],
    single_file: bool = False,
    num_rows: int = 0,
) -> DataFrame:
    """Partition and sort rows so that one file per partition, in name order, follows ``order``.

    A ``num_rows`` estimate adds range partitions until each has about ``ROWS_PER_FILE`` rows.
    ``single_file`` writes with one task, which suits summaries but is slow for a full ledger.
    """
    if single_file:
        rows = rows.repartition(1)
        return rows.sortWithinPartitions(*order) if order else rows
    if not order:
        return rows
    default_partitions = shuffle_partitions(rows.sparkSession)
    num_partitions = min(
        max(num_rows // ROWS_PER_FILE, default_partitions), MAX_SORTED_PARTITIONS
    )
    return sort_into_balanced_ranges(
        rows, order, None if num_partitions == default_partitions else num_partitions
    )


def write_csv(
    rows: DataFrame, path: str, *, split: bool = True, gzip: bool = False
) -> int:
    """Write CSV with headers, one file per partition; ``split`` caps files at ``ROWS_PER_FILE``.

    Disable ``split`` after :func:`sort_for_write`, as split file names do not sort in row order.
    """
    options = {"lineSep": "\n", "maxRecordsPerFile": ROWS_PER_FILE if split else 0}
    if gzip:
        options["compression"] = "gzip"
    return _write_and_count(
        rows.withColumnsRenamed(CSV_HEADERS), path, "csv", **CSV_DIALECT, **options
    )


def write_json_lines(rows: DataFrame, path: str) -> int:
    """Write one JSON object per line, with explicit nulls."""
    return _write_and_count(rows, path, "json", ignoreNullFields=False)


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> int:
    """Write Parquet files, partitioned by the ``partition_by`` columns."""
    return _write_and_count(
        rows, path, "parquet", partitionBy=partition_by, compression=COMPRESSION
    )


def write_by_region(rows: DataFrame, path: str) -> int:
    """Write Parquet partitioned by exact region value.

    Salting spreads a skewed region across the shuffle partitions and caps a small region's file
    count at the partition count, regardless of the number of input tasks. A region that is not a
    valid partition value is hashed, with a warning, and its original value kept in ``REGION_TEXT``.
    """
    region = col("region")
    partition_value = region_folder(col("region"))
    encoded_df = rows.withColumns(
        {
            REGION_TEXT: when(partition_value != region, region),
            "region": partition_value,
        }
    )
    salt = spark_partition_id() % shuffle_partitions(rows.sparkSession)
    balanced_df = (
        encoded_df.withColumn("_salt", salt)
        .hint("rebalance", "region", "_salt")
        .drop("_salt")
    )
    hashed_regions = Observation()
    metrics = count(REGION_TEXT).alias("n"), F.min(REGION_TEXT).alias("example")
    num_rows = write_parquet(
        balanced_df.observe(hashed_regions, *metrics), path, "region"
    )
    if hashed_regions.get["n"]:
        log.warning(
            "%(n)d rows are filed under a digest of a region like %(example)r",
            hashed_regions.get,
        )
    return num_rows


def region_folder(region: Column) -> Column:
    """Return a region's partition value: a hash if unsafe as a directory name, null if empty."""
    max_bytes = MAX_FOLDER_NAME_BYTES - len("region=")
    num_bytes = octet_length(region)
    escaped_bytes = num_bytes + 2 * regexp_count(region, lit(_ESCAPED_IN_FOLDERS))
    is_too_long = (3 * num_bytes > max_bytes) & (escaped_bytes > max_bytes)
    needs_hash = reduce(or_, map(region.contains, _RESERVED_TEXTS), is_too_long)
    return when(needs_hash, sha2(region, 384)).otherwise(empty_to_null(region))


def _write_and_count(
    rows: DataFrame, path: str, file_format: str, **options: Any
) -> int:
    observation = Observation()
    observed_df = rows.observe(observation, count("*").alias("num_rows"))
    observed_df.write.save(path, file_format, "overwrite", **options)
    return observation.get["num_rows"]
