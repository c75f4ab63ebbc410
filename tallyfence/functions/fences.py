"""Outlier detection using the interquartile range (IQR) of each group (Tukey's fences)."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tallyfence.schemas import HIGH, LOW, NORMAL

DEFAULT_FENCE_FACTOR = 1.5

# Absorbs rounding error in interpolated quartiles, so a value exactly on a fence is not flagged.
INTERPOLATION_TOLERANCE = 1e-7


def validate_fence_factor(factor: float) -> None:
    """Raise ``ValueError`` unless the fence factor is non-negative."""
    if not factor >= 0:
        raise ValueError(f"The fence factor must not be negative, but is {factor}")


@dataclass(frozen=True)
class Fences:
    """Outlier bounds at ``factor`` times the IQR below column ``q1`` and above column ``q3``.

    A value is an outlier only if it lies more than ``tolerance`` outside a fence.
    """

    factor: float = DEFAULT_FENCE_FACTOR
    tolerance: float = 0.0
    q1: str = "q1"
    q3: str = "q3"

    def __post_init__(self) -> None:
        validate_fence_factor(self.factor)

    @property
    def low(self) -> Column:
        """The lower fence."""
        return col(self.q1) - self._reach

    @property
    def high(self) -> Column:
        """The upper fence."""
        return col(self.q3) + self._reach

    @property
    def _reach(self) -> Column:
        return (col(self.q3) - col(self.q1)) * float(self.factor)

    def is_low(self, value: Column) -> Column:
        """Return whether the value is below the lower fence; null if it or a quartile is null."""
        return self.low - value > self.tolerance

    def is_high(self, value: Column) -> Column:
        """Return whether the value is above the upper fence; null if it or a quartile is null."""
        return value - self.high > self.tolerance

    def flag(self, value: Column) -> Column:
        """Classify the value as High, Low or Normal; Normal if it or a quartile is null."""
        return (
            when(self.is_high(value), HIGH)
            .when(self.is_low(value), LOW)
            .otherwise(NORMAL)
        )
