"""Shard a corpus by extendible hashing.

Each shard holds the documents whose key hash starts with the shard's bit prefix. Starting from a
single bucket, any bucket over the byte limit is split on its next bit. Splits are planned from
histograms of hashes and row sizes, so the documents are shuffled only once, at write time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyfence.llm.running_totals import with_total_before
from tallyfence.storage import files
from tallyfence.storage.scratch import store

SHARD_BYTES = 64 * 1024**2
MAX_DIRECTORY_SLOTS = 2**23
DIRECTORY_FOLDER = "directory"
DATA_FOLDER = "data"

_HASH_BITS = 62


class Bucket(NamedTuple):
    """The range of hashes sharing the first ``depth`` bits of ``start``, with row size stats."""

    start: int
    depth: int
    n_bytes: int
    largest_row: int

    @property
    def name(self) -> str:
        """The shard name: ``h`` followed by the prefix bits."""
        return "h" + f"{self.start:0{_HASH_BITS}b}"[: self.depth]


@dataclass(frozen=True)
class ShardDirectory:
    """Buckets sorted by hash, covering the hash space without gaps or overlaps."""

    buckets: tuple[Bucket, ...]

    def to_arrow(self) -> pa.Table:
        """Return an Arrow table with one row per bucket, including its ``shard`` name."""
        columns = dict(zip(Bucket._fields, zip(*self.buckets)))
        return pa.table({"shard": [bucket.name for bucket in self.buckets], **columns})

    def find(self, hashes: Column) -> Column:
        """Look up the bucket for each hash and return its :meth:`to_arrow` row as a struct."""
        rows = self.to_arrow().to_struct_array().combine_chunks()

        @arrow_udf(
            "shard string, start long, depth long, n_bytes long, largest_row long"
        )
        def find_bucket(values: pa.Array) -> pa.Array:
            starts = rows.field("start").to_numpy()
            return rows.take(np.searchsorted(starts, values.to_numpy(), "right") - 1)

        return find_bucket(hashes)


def key_hash(key: Column) -> Column:
    """Return the non-negative hash whose leading bits determine the key's shard."""
    return shiftrightunsigned(xxhash64(key), 64 - _HASH_BITS)


def row_bytes(text: Column) -> Column:
    """Return the row size counted towards the limit: the text's UTF-8 bytes plus a terminator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def build_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> ShardDirectory:
    """Split buckets until each fits in ``max_bytes`` or holds a single key.

    Each pass examines a few more bits than the oversized buckets are expected to need, so two
    passes usually suffice. Raises ``ValueError`` if more than ``MAX_DIRECTORY_SLOTS`` slots are
    needed; increase ``max_bytes`` in that case.
    """
    size = row_bytes(col("text")).alias("size")
    entries = store(docs.select(key_hash(col(key)).alias("hash"), size))
    finalized, pending = [], {Bucket(0, 0, 0, 0): 0}
    while pending:
        if (
            len(finalized) + sum(2**bits for bits in pending.values())
            > MAX_DIRECTORY_SLOTS
        ):
            raise ValueError(
                f"Shards of {max_bytes} bytes are too small for this corpus"
            )
        slots = [_slot_starts(bucket, bits) for bucket, bits in pending.items()]
        starts = np.sort(
            np.concatenate([np.int64([bucket.start for bucket in finalized]), *slots])
        )
        histogram = _Histogram(entries, starts)
        oversized = {}
        for parent in pending:
            for bucket, is_final in histogram.split(
                parent.start, parent.depth, max_bytes
            ):
                if is_final:
                    finalized.append(bucket)
                else:
                    bits = (bucket.n_bytes // max_bytes).bit_length() + 1
                    oversized[bucket] = min(max(bits, 4), _HASH_BITS - bucket.depth)
        pending = oversized
    return ShardDirectory(tuple(sorted(finalized)))


def assign_shards(
    docs: DataFrame,
    directory: ShardDirectory,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
) -> DataFrame:
    """Add a ``shard`` column with each row's shard name, replacing any existing one.

    Rows with the same key cannot be split by hash. If one key exceeds the limit, its rows are
    spread across overflow pages such as ``h0110-2`` using a distributed running total.
    """
    bucket = directory.find(key_hash(col(key)))
    rows = docs.select(struct("*").alias("row"), bucket.alias("bucket")).select(
        "row", "bucket.*"
    )
    assigned = rows.select("row", "shard")
    if any(bucket.n_bytes > max_bytes for bucket in directory.buckets):
        is_oversized = col("n_bytes") > max_bytes
        columns = {
            "size": row_bytes(col("row.text")),
            "copy": monotonically_increasing_id(),
        }
        overflow_rows = store(rows.filter(is_oversized).withColumns(columns))
        page = expr(f"total_before div greatest({max_bytes} - largest_row + 1, 1)")
        paged = with_total_before(overflow_rows, "size", ["shard"], ["copy"])
        paged = paged.select("row", concat_ws("-", "shard", page))
        assigned = rows.filter(~is_oversized).select("row", "shard").union(paged)
    row_with_shard = col("row").withField("shard", col("shard"))
    return assigned.select(row_with_shard.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard and the shard directory to a new folder; return the rows.

    Each shard fits in ``max_bytes``, as measured by :func:`row_bytes`, unless it is a single
    oversized row. Null texts count as empty, null keys are treated like any other key, and
    duplicate rows are preserved. Empty input produces one empty bucket and no shard files. An
    existing ``shard`` column is replaced.
    """
    if max_bytes < 1:
        raise ValueError("A shard holds at least one byte")
    spark = docs.sparkSession
    data_path = files.join_path(folder, DATA_FOLDER)
    directory = build_directory(docs, max_bytes, key)
    assigned = assign_shards(docs, directory, max_bytes, key)
    assigned.repartition("shard").write.parquet(
        data_path, partitionBy="shard", compression="zstd"
    )
    directory_df = spark.createDataFrame(directory.to_arrow())
    directory_df.coalesce(1).write.parquet(files.join_path(folder, DIRECTORY_FOLDER))
    return spark.read.schema(assigned.schema).parquet(data_path)


def _slot_starts(bucket: Bucket, bits: int) -> np.ndarray:
    return bucket.start + (np.arange(2**bits) << (_HASH_BITS - bucket.depth - bits))


class _Histogram:
    """Total bytes, maximum row size and min/max hash for each slot delimited by ``starts``."""

    def __init__(self, entries: DataFrame, starts: np.ndarray) -> None:
        @arrow_udf("long")
        def find_slot(hashes: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(starts, hashes.to_numpy(), "right") - 1)

        slots = entries.groupBy(find_slot("hash").alias("slot"))
        summary = slots.agg(
            F.sum("size"), F.max("size"), F.min("hash"), F.max("hash")
        ).toArrow()
        non_empty_slots, *stats = (column.to_numpy() for column in summary.columns)
        self._starts = starts
        self._figures = np.tile([[0], [0], [2**_HASH_BITS], [0]], len(starts))
        self._figures[:, non_empty_slots] = stats

    def split(
        self, start: int, depth: int, max_bytes: int
    ) -> Iterator[tuple[Bucket, bool]]:
        """Split a bucket and yield ``(bucket, is_final)``. Non-final buckets need finer slots."""
        width = 2 ** (_HASH_BITS - depth)
        start_slot, end_slot = np.searchsorted(self._starts, [start, start + width])
        sizes, max_row_sizes, min_hashes, max_hashes = self._figures[
            :, start_slot:end_slot
        ]
        bucket = Bucket(start, depth, int(sizes.sum()), int(max_row_sizes.max()))
        is_final = bucket.n_bytes <= max_bytes or min_hashes.min() == max_hashes.max()
        if is_final or end_slot - start_slot == 1:
            yield bucket, is_final
        else:
            yield from self.split(start, depth + 1, max_bytes)
            yield from self.split(start + width // 2, depth + 1, max_bytes)
