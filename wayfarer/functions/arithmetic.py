"""Null-safe arithmetic on measure columns.

Spark's ANSI ``/`` raises on a zero divisor and plain doubles carry NaN, which
poisons averages and sorts above every number. These helpers give every
measure one missing marker (NULL) and make division return NULL instead of
infinity, NaN or an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_missing(c: Column | str) -> Column:
    """The value as a double, with NaN turned into NULL; zeros and negatives unchanged."""
    v = _col(c).cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL for a NULL part or a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def safe_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x numerator / denominator, dividing first; NULL like :func:`safe_divide`."""
    return safe_divide(numerator, denominator) * F.lit(100.0)


def differs(a: Column | str, b: Column | str, tolerance: float) -> Column:
    """True when exactly one is NULL, or both lie further apart than a share of the larger magnitude."""
    a, b = _col(a), _col(b)
    apart = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))
