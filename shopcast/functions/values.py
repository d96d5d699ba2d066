"""Value clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range of the monthly label: totals are clipped to [0, 20].
LABEL_MIN = 0.0
LABEL_MAX = 20.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: str | Column, lo: float = LABEL_MIN, hi: float = LABEL_MAX) -> Column:
    """Clamp to ``[lo, hi]``; null stays null (``least``/``greatest`` would turn it into a bound)."""
    x = _col(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so averages and comparisons skip it as a missing value."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def fill_zero(c: str | Column) -> Column:
    """Missing becomes 0.0."""
    return F.coalesce(_col(c), F.lit(0.0))
