"""Look up a low-cardinality label, such as a region, without shuffling the ledger.

A table that is too large to broadcast is packed first: labels are dictionary-encoded, and each bit
of the codes is stored as a bitmap over the ids (a bit-sliced index). With 24 labels, consecutive
ids take under two bytes each, so on the order of 100 million ids can still be broadcast.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, row_number, when

from tallyfence.functions.bits import bit_mask, has_bit, word_index
from tallyfence.operators.joins import join_group_summary, lookup
from tallyfence.storage import sizes
from tallyfence.storage.scratch import Snapshot, snapshot
from tallyfence.storage.settings import broadcast_threshold

MAX_PACKED_LABELS = 65_535


class _PackedLabels(NamedTuple):
    codes: Snapshot
    bitmaps: Snapshot
    digit_values: dict[str, int]


def lookup_label(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    label: str,
    *,
    reused: Sequence[str] = (),
    history: DataFrame | None = None,
) -> DataFrame:
    """Add the ``label`` column from ``table``; equivalent to a left :func:`lookup`.

    Fall back to a plain lookup if the table is small or cannot be packed because it has too many
    labels, duplicate or non-integer ids, or bitmaps too large to broadcast.
    """
    labels_df = table.select(key, label)
    table_bytes = sizes.measure_memory_bytes(labels_df)
    packed = (
        _pack_labels(labels_df, key, label)
        if _is_worth_packing(rows, labels_df, key, table_bytes)
        else None
    )
    if packed is None:
        return lookup(
            rows,
            labels_df,
            [key],
            reused=reused,
            history=history,
            table_bytes=table_bytes,
        )
    keyed_df = rows.withColumn("_word", word_index(key))
    digit_values = packed.digit_values.items()
    code = sum(has_bit(name, key).cast("int") * value for name, value in digit_values)
    encoded_df = join_group_summary(
        keyed_df, packed.bitmaps, ["_word"], null_safe=False
    ).withColumn("_code", code)
    labelled_df = join_group_summary(
        encoded_df, packed.codes, ["_code"], null_safe=False
    )
    return labelled_df.select(*(reused or [*rows.columns, label]))


def _is_worth_packing(
    rows: DataFrame, labels_df: DataFrame, key: str, size: int
) -> bool:
    has_integer_ids = {dict(side.dtypes).get(key) for side in (rows, labels_df)} <= {
        "int",
        "bigint",
    }
    return has_integer_ids and 0 <= broadcast_threshold(rows.sparkSession) < size


def _pack_labels(labels_df: DataFrame, key: str, label: str) -> _PackedLabels | None:
    budget = sizes.broadcast_budget(labels_df.sparkSession)
    label_counts = snapshot(labels_df.groupBy(label).count(), num_ids=F.sum("count"))
    # Each id takes about one byte at best. Codes start at 1, reserving 0 for unmatched ids.
    if (
        not 0 < label_counts.num_rows <= MAX_PACKED_LABELS
        or label_counts.metrics["num_ids"] > budget
    ):
        return None
    code = row_number().over(Window.orderBy(label))
    codes = snapshot(label_counts.table.select(label, code.alias("_code")))

    digit_values = {
        f"_digit_{bit}": 2**bit for bit in range(codes.num_rows.bit_length())
    }
    bit_slices = [
        bit_or(when(col("_code").bitwiseAND(value) != 0, bit_mask(key))).alias(name)
        for name, value in digit_values.items()
    ]
    num_duplicates = count("*") - bit_count(bit_or(bit_mask(key)))
    word_groups = join_group_summary(
        labels_df.dropna(subset=[key]), codes, [label]
    ).groupBy(word_index(key).alias("_word"))
    bitmaps = snapshot(
        word_groups.agg(num_duplicates.alias("_repeats"), *bit_slices),
        repeats=F.sum("_repeats"),
    )
    if bitmaps.metrics["repeats"] or bitmaps.num_bytes > budget:
        return None
    return _PackedLabels(codes, bitmaps, digit_values)
