"""Pack an oversized lookup table so it can be broadcast, avoiding a shuffle of the ledger.

Per-row overhead dominates the size of narrow rows in a join's hash table. To reduce it, each range
of 64 consecutive ids is packed into a block with one array per column and a bitmap of its ids.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from tallyfence.functions.bits import bit_mask, count_bits_below, has_bit, word_index
from tallyfence.operators.id_sets import build_id_bitmap
from tallyfence.operators.joins import lookup
from tallyfence.storage import sizes
from tallyfence.storage.scratch import store

# Overhead per block, overhead per array, and fixed size per element (excluding string contents).
_BLOCK_BYTES = 64
_ARRAY_BYTES = 24
_ELEMENT_BYTES = {"int": 4, "date": 4, "bigint": 8, "double": 8, "string": 8}


class LookupBlocks(NamedTuple):
    """A lookup table packed into blocks and checked against the broadcast size limit."""

    table: DataFrame
    key: str
    columns: list[str]
    num_bytes: int

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add the lookup columns; equivalent to a left :func:`lookup` on the original table."""
        keyed_df = df.withColumn("_word", word_index(self.key))
        joined_df = lookup(keyed_df, self.table, ["_word"], table_bytes=self.num_bytes)
        array_index = when(
            has_bit("_bits", self.key), count_bits_below("_bits", self.key)
        )
        lookup_values = {name: get(name, array_index) for name in self.columns}
        return joined_df.withColumns(lookup_values).drop("_word", "_bits")


def pack_into_blocks(table: DataFrame, key: str) -> LookupBlocks | None:
    """Pack a lookup table into blocks.

    Return None for duplicate or non-integer ids, unsupported column types, or a result that is
    empty or still too large to broadcast.
    """
    spark = table.sparkSession
    dtypes = dict(table.dtypes)
    is_packable = dtypes.pop(key) in ("int", "bigint") and set(dtypes.values()) <= set(
        _ELEMENT_BYTES
    )
    if not (is_packable and sizes.may_broadcast(spark, _BLOCK_BYTES)):
        return None

    non_null_df = table.dropna(subset=[key])
    payload_bytes = F.sum(
        sum(_element_bytes(name, dtype) for name, dtype in dtypes.items())
    )
    bitmap_df = build_id_bitmap(
        non_null_df, key, count("*").alias("num_rows"), payload_bytes.alias("num_bytes")
    )
    num_duplicates, num_bytes = bitmap_df.agg(
        F.sum(col("num_rows") - bit_count("_bits")),
        F.sum(col("num_bytes") + _BLOCK_BYTES + _ARRAY_BYTES * len(dtypes)),
    ).first()
    if num_duplicates or not num_bytes or not sizes.may_broadcast(spark, num_bytes):
        return None

    blocks_df = non_null_df.groupBy(word_index(key).alias("_word")).agg(
        bit_or(bit_mask(key)).alias("_bits"),
        sort_array(collect_list(struct(key, *dtypes))).alias("_rows"),
    )
    arrays = [col("_rows")[name].alias(name) for name in dtypes]
    return LookupBlocks(
        store(blocks_df.select("_word", "_bits", *arrays)), key, list(dtypes), num_bytes
    )


def _element_bytes(column: str, dtype: str) -> Column:
    """Return an array element's size in bytes, padding strings to a multiple of eight."""
    length = coalesce(octet_length(column), lit(0)) if dtype == "string" else lit(0)
    return ceil(length / 8) * 8 + _ELEMENT_BYTES[dtype]
