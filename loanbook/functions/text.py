"""Text renderings used in finding messages and report lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_field(col: Column) -> Column:
    """A number rounded to 2 decimals in a 6-character field.

    This is the ``90.99`` picture of the report masks: a leading blank for the
    sign, at least one integer digit, and ``' ##.##'`` once the rounded value
    needs three integer digits (values from 100 up are hidden, as in the
    original reports; the number itself travels in ``observed_value``).
    """
    return F.to_char(F.round(col, 2), F.lit("MI90.99"))


def plain_number(col: Column) -> Column:
    """A decimal as plain text: no trailing zeros, no trailing point, no
    leading zero before the point (``4.500`` -> ``4.5``, ``0.500`` -> ``.5``,
    ``228000.00`` -> ``228000``).  NULL stays NULL."""
    s = col.cast("string")
    s = F.when(s.contains("."), F.regexp_replace(s, r"0+$", "")).otherwise(s)
    s = F.regexp_replace(s, r"\.$", "")
    return F.regexp_replace(s, r"^(-?)0\.", "$1.")


def day_month_year(col: Column) -> Column:
    """A timestamp as ``DD-MON-YYYY`` with an upper-case month (01-MAR-2021)."""
    return F.upper(F.date_format(col, "dd-MMM-yyyy"))


def ts_literal(value: datetime) -> Column:
    """A zone-less timestamp literal; independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def text(col: Column) -> Column:
    """Value as text, with NULL printed as nothing (string concatenation that
    treats NULL as empty)."""
    return F.coalesce(col.cast("string"), F.lit(""))
