"""Listings of book loans by origination date range and by term."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.numbering import number_rows
from loanbook.functions.text import day_month_year, plain_number, text, ts_literal


def date_range_filter(start: datetime, end: datetime, foreclosure_status=None, foreclosure_start=None):
    """Inclusive origination range plus the optional filters.  An end given
    as a date means midnight, so later times that day fall outside."""
    pred = F.col("origination_date").between(ts_literal(start), ts_literal(end))
    if foreclosure_status is not None:
        pred = pred & (F.col("foreclosure_status") == F.lit(foreclosure_status))
    if foreclosure_start is not None:
        pred = pred & (F.col("foreclosure_start_date") >= ts_literal(foreclosure_start))
    return pred


LISTING_COLUMNS = [
    "loan_id",
    "original_upb",
    "ltv",
    "origination_date",
    "foreclosure_status",
    "foreclosure_start_date",
]


def loans_by_date_range(
    loans: DataFrame, start: datetime, end: datetime, foreclosure_status=None, foreclosure_start=None
) -> DataFrame:
    """Loans originated in ``[start, end]``, optionally filtered, by loan id."""
    return (
        loans.filter(date_range_filter(start, end, foreclosure_status, foreclosure_start))
        .select(*LISTING_COLUMNS)
        .orderBy("loan_id")
    )


def loan_listing(selected: DataFrame) -> DataFrame:
    """Number the selected loans 1, 2, ... in loan id order and render a line each.

    Numbering is distributed (range partitions plus per-partition offsets),
    so a long listing never passes through a single task.
    """
    numbered = number_rows(selected.select(*LISTING_COLUMNS), ["loan_id"], name="row_number")
    line = F.concat(
        F.col("row_number").cast("string"),
        F.lit(". Loan ID: "),
        text(F.col("loan_id")),
        F.lit(", Original UPB: "),
        text(plain_number(F.col("original_upb"))),
        F.lit(", LTV: "),
        text(plain_number(F.col("ltv"))),
        F.lit("%, Origination Date: "),
        text(day_month_year(F.col("origination_date"))),
        F.lit(", Foreclosure Status: "),
        F.coalesce(F.col("foreclosure_status"), F.lit("N/A")),
        F.lit(", Foreclosure Start Date: "),
        F.coalesce(day_month_year(F.col("foreclosure_start_date")), F.lit("N/A")),
    )
    return numbered.select("row_number", "loan_id", line.alias("line"))


def loans_by_term(loans: DataFrame, term: int | None) -> DataFrame:
    """Loans of one term with a text line each and the true row count.

    The count is one aggregate value, attached to every row as a literal.
    """
    if term is None:
        rows = loans.filter(F.lit(False))
    else:
        rows = loans.filter(F.col("loan_term") == F.lit(int(term)))
    rows = rows.select("loan_id", "interest_rate", "loan_term")
    fetched = rows.count()
    line = F.concat(
        F.lit("Loan ID: "),
        text(F.col("loan_id")),
        F.lit(", Interest Rate: "),
        text(plain_number(F.col("interest_rate"))),
        F.lit(", Loan Term: "),
        text(F.col("loan_term")),
    )
    return rows.withColumn("line", line).withColumn("fetched", F.lit(fetched).cast("long"))
