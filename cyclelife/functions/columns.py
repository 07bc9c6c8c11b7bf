"""Null-safe column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL so that aggregates skip it, as missing values should be skipped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(col: str, dtype: str) -> Column:
    """True for a NULL cell, and for a NaN cell of a floating-point column."""
    c = F.col(col)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def pearson(x: Column, y: Column) -> Column:
    """Pearson's r over the rows where both values are present.

    NULL with fewer than two complete pairs or when either side is constant. ``corr`` would
    raise on a constant column under ANSI mode, and ``DataFrame.stat.corr`` does not skip
    incomplete pairs.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # Rounding can push |r| a hair past 1; clip inside the guard, since least/greatest skip NULLs.
    return F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
