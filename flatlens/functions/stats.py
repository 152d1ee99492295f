"""Means that keep every value and do not depend on how rows are partitioned.

A floating-point ``avg`` depends on the order in which partial sums meet, so
the same data split differently across tasks can give means that differ in
the last bits -- enough to break rank ties and make reruns disagree. Here
each value is cut at 2^-20 into a whole number of such units and a rest. The
units are summed exactly, in three 21-bit limbs that plain ``bigint``
aggregation handles fast and combines before the shuffle, below about
4 * 10^12 rows per group. The rests are summed as doubles; they are so small
that the order of their sum does not reach the last bits of the mean.

Values from 2^42 on, infinities and NaN go into the sum of doubles whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from flatlens.functions.parsing import _col

UNITS = float(1 << 20)
LIMB_BITS = 21
_MASK = (1 << LIMB_BITS) - 1
_WIDE = DecimalType(38, 0)


def _parts(c: Column | str) -> dict[str, Column]:
    """The summands of a value: three limbs of its units, the rest, and 1 if it is there."""
    v = _col(c).cast("double")
    units = F.when(F.abs(v) < F.lit(float(1 << 42)), F.floor(v * F.lit(UNITS)))
    return {
        "high": F.shiftright(units, 2 * LIMB_BITS),
        "mid": F.shiftright(units, LIMB_BITS).bitwiseAND(F.lit(_MASK)),
        "low": units.bitwiseAND(F.lit(_MASK)),
        "rest": v - F.coalesce(units.cast("double") / F.lit(UNITS), F.lit(0.0)),
        "n": F.when(v.isNotNull(), 1),
    }


def _mean(part: Callable[[str], Column]) -> Column:
    """The mean from the total of each part; NULL when no value was there."""
    units = (
        part("high").cast(_WIDE) * F.lit(1 << (2 * LIMB_BITS))
        + part("mid").cast(_WIDE) * F.lit(1 << LIMB_BITS)
        + part("low").cast(_WIDE)
    )
    total = F.coalesce(units.cast("double") / F.lit(UNITS), F.lit(0.0)) + part("rest")
    return F.try_divide(total, part("n"))


def mean(c: Column | str) -> Column:
    """Aggregate: the mean of the non-NULL values as DOUBLE; NULL when there are none."""
    parts = _parts(c)
    return _mean(lambda name: F.sum(parts[name]))


def mean_if(cond: Column, c: Column | str) -> Column:
    """Aggregate: the mean of the values on rows where ``cond`` holds."""
    return mean(F.when(cond, _col(c)))


def partial_sums(c: Column | str, name: str) -> list[Column]:
    """Aggregates: the totals of the parts of ``c`` as ``name__high`` and so on, to
    be merged later by :func:`merged_mean`, whatever the grouping in between."""
    return [F.sum(part).alias(f"{name}__{suffix}") for suffix, part in _parts(c).items()]


def merged_mean(
    name: str, cond: Column | None = None, total: Callable[[Column], Column] = F.sum
) -> Column:
    """The mean over rows of :func:`partial_sums` (where ``cond`` holds).

    ``total`` adds up a column: an aggregate, a window sum, or nothing for the
    mean of a single row.
    """

    def part(suffix: str) -> Column:
        c = F.col(f"{name}__{suffix}")
        return total(c if cond is None else F.when(cond, c))

    return _mean(part)
