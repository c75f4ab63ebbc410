"""Exact quantile definitions, expressed as ranks in a group's sorted values.

========  =====================================================  ===================
rule      p-quantile of n values                                 q1, q3 of 1,2,3,4
========  =====================================================  ===================
discrete  the ceil(np)th smallest                                1, 3
def5      the same, averaged with the next if np is an integer   1.5, 3.5
linear    interpolated at zero-based position (n-1)p             1.75, 3.25
========  =====================================================  ===================
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

DISCRETE, DEF5, LINEAR = EXACT_RULES = ("discrete", "def5", "linear")

_QUANTILE_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class Quantile:
    """An exact quantile at probability ``share`` (0 to 1), computed according to ``rule``."""

    share: float
    rule: str = DISCRETE

    def __post_init__(self) -> None:
        if self.rule not in EXACT_RULES:
            raise ValueError(
                f"Unknown quantile rule {self.rule!r}; choose from {EXACT_RULES}"
            )
        if not 0 <= self.share <= 1:
            raise ValueError(
                f"A quantile's share must be from 0 to 1, but is {self.share}"
            )

    def ranks(self, count: str) -> list[Column]:
        """Return the quantile's one or two 1-based ranks, given the group size in column ``count``.

        Uses integer arithmetic because in floating point 100 * 0.07 is slightly greater than 7.
        """
        numer, denom = self._ratio
        scaled = (
            f"({count} - 1) * {numer}" if self.rule == LINEAR else f"{count} * {numer}"
        )
        floor = f"{scaled} div {denom}"
        ceil = f"({scaled} + {denom - 1}) div {denom}"
        ranks_by_rule = {
            DISCRETE: [f"greatest({ceil}, 1)"],
            DEF5: [f"greatest({ceil}, 1)", f"least({floor} + 1, {count})"],
            LINEAR: [f"{floor} + 1", f"{ceil} + 1"],
        }
        return [expr(rank) for rank in ranks_by_rule[self.rule]]

    def value(self, count: str, values: list[Column]) -> Column:
        """Compute the quantile from the values at :meth:`ranks`, halving them to avoid overflow."""
        if self.rule == DISCRETE:
            return values[0]
        lower, upper = values
        if self.rule == DEF5:
            interpolated = lower / 2 + upper / 2
        else:
            numer, denom = self._ratio
            fraction = expr(f"({count} - 1) * {numer} % {denom} / {denom}")
            interpolated = (lower / 2 + (upper / 2 - lower / 2) * fraction) * 2
        return when(lower == upper, lower).otherwise(interpolated)

    @property
    def _ratio(self) -> tuple[int, int]:
        return (
            Fraction(self.share)
            .limit_denominator(_QUANTILE_RESOLUTION)
            .as_integer_ratio()
        )
