"""Shared streaming components: the file source, triggers and fault-tolerant sinks."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyfence.sources.writers import write_parquet
from tallyfence.storage import files
from tallyfence.storage.commits import CommitFolder
from tallyfence.storage.parquet import empty_table, read_parquet

SUMMARY_VERSIONS_KEPT = 10

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamSource:
    """A streaming source over a landing directory or single file. Files must appear atomically."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    max_bytes_per_batch: int = 64 * 1024**3

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads new files in size-limited micro-batches."""
        path = self.path
        if files.is_file(self.spark, path):
            # The file source accepts a directory or glob, but not a plain file path.
            parent, separator, file_name = path.rpartition("/")
            path = f"{parent}{separator}{{{file_name}}}"
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", self.max_bytes_per_batch
        )
        return reader.load(path, self.file_format, self.schema)


@dataclass(frozen=True)
class StreamSink:
    """A directory containing one streaming query's outputs and checkpoint.

    A query restarted on the same directory resumes from its checkpoint. With a trigger ``interval``
    such as ``"1 minute"`` it runs indefinitely; otherwise it processes available data and stops.
    """

    spark: SparkSession
    path: str
    interval: str | None = None

    def folder(self, name: str) -> str:
        """Return the path of the named output."""
        return files.join_path(self.path, name)

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this sink's checkpoint location and trigger."""
        writer = rows.writeStream.option(
            "checkpointLocation", self.folder("checkpoint")
        )
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)

    def append_rows(self, stream: DataFrame, transform: Transform) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch and append the result as Parquet exactly once."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.append_batch(transform(batch), batch_id)

        return self.writer(stream).foreachBatch(process_batch).start()

    def append_batch(self, rows: DataFrame, batch_id: int, name: str = "rows") -> None:
        """Write a micro-batch to its own partition, overwriting it so replays are idempotent."""
        write_parquet(rows, files.join_path(self.folder(name), f"batch_id={batch_id}"))

    def read_rows(self, schema: StructType, name: str = "rows") -> DataFrame:
        """Read all rows appended so far."""
        if not files.exists(self.spark, self.folder(name)):
            return empty_table(self.spark, schema)
        return read_parquet(self.spark, self.folder(name), schema)

    def keep_summary(
        self, stream: DataFrame, aggregate: Transform, merge: Transform
    ) -> StreamingQuery:
        """Aggregate each batch, ``merge`` it with the stored summary and commit a new version.

        Each version records its batch ID, so replayed batches are skipped. Of the versions written
        by this run, the latest ``SUMMARY_VERSIONS_KEPT`` are retained for in-flight readers.
        """
        retained_versions: deque[files.ManagedFolder] = deque()

        def publish_summary(batch: DataFrame, batch_id: int) -> None:
            versions = CommitFolder(batch.sparkSession, self.folder("summary"))
            if versions.finished() and versions.read_values()["batch_id"] >= batch_id:
                return
            delta_df = aggregate(batch)
            with versions.commit() as commit:
                commit.write(
                    "figures", merge(delta_df.union(self.read_summary(delta_df.schema)))
                )
                commit.write_values({"batch_id": batch_id})
            retained_versions.append(commit.folder)
            if len(retained_versions) > SUMMARY_VERSIONS_KEPT:
                retained_versions.popleft().remove()

        return self.writer(stream).foreachBatch(publish_summary).start()

    def read_summary(self, schema: StructType) -> DataFrame:
        """Read the latest summary version committed by :meth:`keep_summary`."""
        return CommitFolder(self.spark, self.folder("summary")).read_latest(
            "figures", schema
        )
