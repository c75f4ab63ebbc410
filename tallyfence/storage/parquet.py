"""Read Parquet datasets written by this library, using their known schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyfence.storage import files

# Zstandard compresses ledger data much better than Spark's default codec, Snappy.
COMPRESSION = "zstd"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema``; also works on a directory with no data files."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_partitions(
    spark: SparkSession, path: str, pattern: str, schema: StructType
) -> DataFrame:
    """Read the partitions matching a glob pattern, without listing files in other partitions."""
    partition_paths = files.glob(spark, files.join_path(path, pattern))
    if not partition_paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema``, as a placeholder for output not yet written."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)
