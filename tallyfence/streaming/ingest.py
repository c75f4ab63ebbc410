"""Ingest transaction CSV files as they arrive and maintain a per-file load log.

Lines are appended to the ``outcome=accepted`` and ``outcome=quarantine`` partitions. Each batch is
parsed once and written to its own ``batch_id`` partition in every output. Replaying a batch after a
restart overwrites those partitions, so no rows are lost or duplicated.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType

from tallyfence import schemas
from tallyfence.sources import csv_lines, readers
from tallyfence.storage.parquet import read_partitions
from tallyfence.storage.scratch import brief_scratch_folder
from tallyfence.streaming.runtime import StreamSink, StreamSource

LINES_FOLDER = "transaction_lines"
LOG_FOLDER = "load_log"

LOAD_LOG = schemas.build_schema(
    file_name=StringType(),
    num_accepted=LongType(),
    num_rejected=LongType(),
    total_amt=DoubleType(),
)


def ingest_files(path: str, destination: StreamSink) -> StreamingQuery:
    """Ingest CSV files from a landing directory."""
    feed = StreamSource(
        destination.spark, path, schemas.build_schema(line_text=StringType()), "text"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with brief_scratch_folder(destination.spark, "batch") as scratch_dir:
            _load_batch(
                destination,
                readers.number_by_block(batch, "line_no", scratch_dir),
                batch_id,
            )

    return (
        destination.writer(readers.with_file_blocks(feed.stream()))
        .foreachBatch(process_batch)
        .start()
    )


def ingest_lines(feed: StreamSource, destination: StreamSink) -> StreamingQuery:
    """Ingest a feed of numbered lines; a file's lines may arrive out of order or across batches."""
    return (
        destination.writer(feed.stream())
        .foreachBatch(partial(_load_batch, destination))
        .start()
    )


def read_load_log(destination: StreamSink) -> DataFrame:
    """Return accepted and rejected line counts and accepted amount per file, across all batches."""
    totals = [
        F.sum(name).alias(name)
        for name in ("num_accepted", "num_rejected", "total_amt")
    ]
    return destination.read_rows(LOAD_LOG, LOG_FOLDER).groupBy("file_name").agg(*totals)


def _load_batch(destination: StreamSink, lines: DataFrame, batch_id: int) -> None:
    path = destination.folder(LINES_FOLDER)
    parsed_df = csv_lines.parse_lines(lines, schemas.TRANSACTIONS)
    output_df = parsed_df.withColumn("batch_id", lit(batch_id))
    writer = output_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        path, "overwrite", partitionBy=[csv_lines.OUTCOME_COLUMN, "batch_id"]
    )
    written_df = read_partitions(
        lines.sparkSession, path, f"*/batch_id={batch_id}", output_df.schema
    )
    destination.append_batch(csv_lines.build_load_log(written_df), batch_id, LOG_FOLDER)
