"""Small column predicates shared by every job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c) -> Column:
    """A measurement that is present: non-null and not NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def missing(c) -> Column:
    """The negation of ``usable``: null or NaN."""
    return ~usable(c)


def usable_or_null(c) -> Column:
    """The value when usable, else null, so aggregates skip NaN as well as null."""
    x = _col(c)
    return F.when(usable(x), x)


def all_usable(*cols) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & usable(c)
    return out


def _exact(c) -> Column:
    """A usable value as a decimal with twelve places; what is too large for one is no measurement."""
    return usable_or_null(c).try_cast("decimal(38,12)")


def exact_sum(c) -> Column:
    """The sum of the usable values, the same in any order of rows."""
    return F.sum(_exact(c))


def exact_mean(c) -> Column:
    """The mean of the usable values, the same in any order of rows, so that equal means compare equal."""
    return (F.sum(_exact(c)) / F.count(_exact(c))).cast("double")
