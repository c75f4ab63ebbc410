"""Column expressions that locate an integer id in a bitmap of 64-bit words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
)

IDS_PER_WORD = 64


def word_index(id_column: str) -> Column:
    """Return the index of the word that contains the id; null ids map to a separate null index."""
    return shiftright(col(id_column).cast("bigint"), 6)


def bit_mask(id_column: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    offset = coalesce(col(id_column).bitwiseAND(IDS_PER_WORD - 1).cast("int"), lit(0))
    return call_function("shiftleft", lit(1).cast("bigint"), offset)


def has_bit(word_column: str, id_column: str) -> Column:
    """Return whether the id's bit is set in ``word_column``; false if the word is null."""
    return coalesce(word_column, lit(0)).bitwiseAND(bit_mask(id_column)) != 0


def count_bits_below(word_column: str, id_column: str) -> Column:
    """Count the set bits in ``word_column`` below the id's bit offset."""
    offset = col(id_column).bitwiseAND(IDS_PER_WORD - 1).cast("int")
    upper_mask = call_function("shiftleft", lit(-1).cast("bigint"), offset)
    return bit_count(col(word_column).bitwiseAND(bitwise_not(upper_mask)))
