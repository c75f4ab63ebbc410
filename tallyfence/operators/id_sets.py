"""Set operations on integer ids, stored as bitmaps of 64-bit words.

Ledger ids are consecutive, so each word encodes up to 64 ids, greatly reducing shuffle and
broadcast size. Sparse ids take one word each. All results are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import LongType

from tallyfence.functions.bits import IDS_PER_WORD, bit_mask, has_bit, word_index
from tallyfence.operators.joins import join_group_summary
from tallyfence.schemas import build_schema
from tallyfence.storage.scratch import Snapshot, snapshot
from tallyfence.storage.sizes import broadcast_budget

ID_BITMAP_SCHEMA = build_schema(_word=LongType(), _bits=LongType())


def build_id_bitmap(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Build a bitmap (``ID_BITMAP_SCHEMA``) of column ``key``, with optional per-word aggregates."""
    bits = bit_or(bit_mask(key)).alias("_bits")
    return rows.groupBy(word_index(key).alias("_word")).agg(bits, *aggregates)


def count_ids(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with ``num_rows`` and the distinct count ``num_ids``; null counts as one id."""
    bitmap_df = build_id_bitmap(rows, key, count("*").alias("num_rows"))
    return bitmap_df.agg(
        coalesce(F.sum("num_rows"), lit(0)).alias("num_rows"),
        coalesce(F.sum(bit_count("_bits")), lit(0)).alias("num_ids"),
    )


def count_duplicate_rows(rows: DataFrame, key: str) -> int:
    """Count duplicate rows, excluding the first occurrence of each id."""
    num_rows, num_ids = count_ids(rows, key).first()
    return num_rows - num_ids


def filter_by_ids(
    stored_df: DataFrame, ids_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Return stored rows whose id is (``semi``) or is not (``anti``) in the smaller ``ids_df``."""
    return (members if how == "semi" else non_members)(
        stored_df, build_id_bitmap(ids_df, key), key
    )


def members(rows: DataFrame, words: DataFrame, key: str) -> DataFrame:
    """Return rows whose id is in the bitmap, skipping files outside its id range.

    No rows are shuffled if the bitmap can be broadcast; otherwise only candidate matches are.
    """
    start_id = col("_word") * IDS_PER_WORD
    bitmap = snapshot(
        words, least=F.min(start_id), greatest=F.max(start_id) + (IDS_PER_WORD - 1)
    )
    in_range = col(key).between(bitmap.metrics["least"], bitmap.metrics["greatest"])
    candidates_df, _ = _prefilter_by_bitmap(
        rows.filter(in_range | col(key).isNull()), bitmap, key
    )
    return _filter_by_bitmap(
        candidates_df, bitmap, word_index(key), has_bit("_bits", key)
    )


def non_members(rows: DataFrame, words: DataFrame, key: str) -> DataFrame:
    """Return the complement of :func:`members`. At most the candidate matches are shuffled."""
    bitmap = snapshot(words)
    candidates_df, unmatched_df = _prefilter_by_bitmap(rows, bitmap, key)
    return _filter_by_bitmap(
        candidates_df, bitmap, word_index(key), ~has_bit("_bits", key)
    ).union(unmatched_df)


def exclude_known_ids(
    candidates_df: DataFrame, known_bitmaps: DataFrame, key: str
) -> DataFrame:
    """Anti-join candidates (one row per id) against a union of :func:`build_id_bitmap` tables."""
    is_known = (word_index(key) == col("_word")) & has_bit("_bits", key)
    return candidates_df.join(known_bitmaps, is_known, "anti")


def find_duplicate_candidates(rows: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate id, possibly with some false positives.

    An id that occurs twice cancels out in its word's XOR. If such ids do not account for all of a
    word's duplicates, some id occurs three or more times, so every id in that word is included.
    """
    odd_bits = bit_xor(bit_mask(key)).alias("odd")
    bitmap_df = build_id_bitmap(rows, key, count("*").alias("num_rows"), odd_bits)
    even_bits = col("_bits").bitwiseXOR(col("odd"))
    num_duplicates = col("num_rows") - bit_count("_bits")
    candidate_bits = when(num_duplicates == bit_count(even_bits), even_bits).otherwise(
        col("_bits")
    )
    return members(
        rows,
        bitmap_df.filter(num_duplicates > 0).select(
            "_word", candidate_bits.alias("_bits")
        ),
        key,
    )


def _prefilter_by_bitmap(
    rows: DataFrame, words: Snapshot, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidates to check against the full bitmap and definite non-matches.

    A bitmap too large to broadcast is compressed by hashing its words into buckets and ORing them.
    Like a Bloom filter, the result has no false negatives and few false positives.
    """
    budget = broadcast_budget(rows.sparkSession)
    if not budget < words.num_bytes < budget * IDS_PER_WORD:
        return rows, rows.limit(0)
    num_buckets = max(words.num_rows * budget // words.num_bytes, 1)
    buckets = words.table.groupBy(pmod(F.hash("_word"), num_buckets).alias("_word"))
    prefilter = snapshot(buckets.agg(bit_or("_bits").alias("_bits")))
    bucket = pmod(F.hash(word_index(key)), num_buckets)
    is_candidate = has_bit("_bits", key)
    return _filter_by_bitmap(rows, prefilter, bucket, is_candidate), _filter_by_bitmap(
        rows, prefilter, bucket, ~is_candidate
    )


def _filter_by_bitmap(
    rows: DataFrame, words: Snapshot, word_key: Column, condition: Column
) -> DataFrame:
    joined_df = join_group_summary(rows.withColumn("_word", word_key), words, ["_word"])
    return joined_df.filter(condition).drop(*ID_BITMAP_SCHEMA.names)
