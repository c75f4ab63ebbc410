"""Histogram binning that needs no prior knowledge of the value range.

Bin indexes are non-decreasing in the value, so sorting by bin approximately sorts the values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, ln, signum, try_divide

# Number of sub-bins used to refine a bin that is too coarse.
SUB_BINS_PER_BIN = 4096

_BINS_PER_LOG_UNIT = 100
_MIN_LOG = -745


def initial_bin(value: Column) -> Column:
    """Return the index of the value's log-scale bin.

    Bins are 1% wide, so fewer than 300,000 cover all doubles. Zero and null share a bin.
    """
    abs_index = floor((ln(F.abs(value)) - _MIN_LOG) * _BINS_PER_LOG_UNIT)
    return coalesce(signum(value).cast("bigint") * abs_index, lit(0))


def refined_bin(value: Column, low: Column, high: Column) -> Column:
    """Return the index of the value's equal-width sub-bin between ``low`` and ``high``.

    The two bounds never share a sub-bin unless they are equal.
    """
    return coalesce(
        floor(try_divide(value - low, high - low) * SUB_BINS_PER_BIN), lit(0)
    )
