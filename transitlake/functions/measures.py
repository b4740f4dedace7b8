"""Exact, order-independent measures for Gold tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each value is taken at its shortest decimal text and summed exactly, so the
# mean does not depend on row order or partitioning.
_EXACT = "decimal(38,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: Column | str, scale: int = 2) -> Column:
    """Aggregate: mean of a double column, rounded half away from zero.

    Summing doubles depends on the order rows meet, which differs between
    runs and partition counts; a decimal sum does not.  The quotient keeps 12
    decimals before the final rounding.  Only a group with values too large for
    that (about 1e26) falls back to the mean of doubles.
    """
    x = _col(c)
    fits = x.try_cast(_EXACT)
    exact = F.try_sum(fits)
    return F.when((F.count(fits) == F.count(x)) & exact.isNotNull(),
                  F.round(exact / F.count(x), scale)).otherwise(
                      F.round(F.avg(x).cast("double"), scale)).cast("double")


def round_half_away(c: Column | str, scale: int = 2) -> Column:
    """Round a double half away from zero at its decimal text (10.075 -> 10.08)."""
    return F.round(_col(c), scale)


def share(part: Column, whole: Column, scale: int = 4) -> Column:
    """``part / whole`` of two counts, rounded once, half away from zero.

    Whole numbers throughout: a quotient rounded to some decimals first could
    be pushed over the half by that.
    """
    unit = 10 ** scale
    halves = part.cast("bigint") * (2 * unit) + whole
    return F.call_function("div", halves, 2 * whole).cast("double") / unit
