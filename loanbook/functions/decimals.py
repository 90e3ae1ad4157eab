"""Exact decimal helpers.

Spark runs with ANSI mode on, so a division by zero or a decimal overflow
raises.  The helpers here return NULL instead and let the caller turn that
NULL into an explicit fault column, because a silent NULL would pass every
rule.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATIO = T.DecimalType(38, 10)
OBSERVED = T.DecimalType(20, 3)


def dec(value, precision: int | None = None, scale: int | None = None) -> Column:
    """A decimal literal, typed from its text so no double slips in."""
    d = Decimal(str(value))
    if precision is None:
        sign, digits, exp = d.as_tuple()
        scale = max(0, -exp)
        precision = max(len(digits), scale + 1)
    return F.lit(d).cast(T.DecimalType(precision, scale))


def round_into(col: Column, dtype: T.DecimalType) -> Column:
    """Round half away from zero to ``dtype``'s scale; NULL when it does not fit."""
    return F.round(col, dtype.scale).try_cast(dtype)


def overflows(col: Column, dtype: T.DecimalType) -> Column:
    """True when a non-NULL value does not fit ``dtype`` after rounding."""
    return col.isNotNull() & round_into(col, dtype).isNull()


def observed(col: Column) -> Column:
    """The ``observed_value`` of a finding: the tested number at 3 decimals."""
    return round_into(col, OBSERVED)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as decimal(38,10); NULL for a zero divisor."""
    return F.try_divide(numerator, denominator).try_cast(RATIO)
