"""Small column expressions.

Spark orders NaN above every number, so ``NaN > 60`` is true; the helpers
below make the NaN and null cases explicit instead of relying on comparison
semantics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunscore import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite_value(c) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


finite = is_finite_value


def in_window(c, window=config.WINDOW) -> Column:
    """``lo <= c <= hi``; null and NaN fail."""
    c = _col(c)
    lo, hi = window
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(float(lo))) & (c <= F.lit(float(hi)))


def nan_safe_double(c) -> Column:
    """Null becomes NaN, so that an aggregate over it turns NaN (as a Python
    float list would) instead of silently skipping the value."""
    return F.coalesce(_col(c).cast("double"), F.lit(float("nan")))
