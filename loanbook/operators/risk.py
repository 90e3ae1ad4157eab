"""Risk scoring of selected book loans and its report lines.

Selection is a conjunction of the given predicates; an argument left out adds
no predicate at all.  Scoring is a projection over the book: no join and no
shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.decimals import dec, round_into
from loanbook.functions.text import percent_field, plain_number, text

SCORE_TYPE = T.DecimalType(5, 2)


def selection(
    term: int | None,
    loan_type: str | None = None,
    min_rate: Decimal | float | str | None = None,
    max_rate: Decimal | float | str | None = None,
) -> Column:
    """Predicate of :func:`select_loans`.  A NULL term selects nothing."""
    if term is None:
        return F.lit(False)
    pred = F.col("loan_term") == F.lit(int(term))
    if loan_type is not None:
        pred = pred & (F.col("loan_type") == F.lit(loan_type))
    if min_rate is not None:
        pred = pred & (F.col("interest_rate") >= dec(min_rate))
    if max_rate is not None:
        pred = pred & (F.col("interest_rate") <= dec(max_rate))
    # Left as a plain conjunction so that it reaches the Parquet scan as
    # pushed filters; a NULL comparison does not select.
    return pred


def select_loans(loans: DataFrame, term: int | None, loan_type=None, min_rate=None, max_rate=None) -> DataFrame:
    """Book loans of one term, optionally of one type and within a rate band."""
    return loans.filter(selection(term, loan_type, min_rate, max_rate)).select(
        "loan_id", "loan_term", "loan_type", "interest_rate"
    )


def _raw_score() -> Column:
    score = F.col("borrower_credit_score")
    raw = F.try_divide(F.col("interest_rate") * dec(100), score.cast(T.DecimalType(10, 0)))
    return F.when(score > 0, F.round(raw, 2))


def risk_score_column() -> Column:
    """``interest_rate * 100 / credit score`` at 2 decimals; NULL when the
    score is not positive or the value does not fit decimal(5,2)."""
    return round_into(_raw_score(), SCORE_TYPE)


def risk_score(loans: DataFrame) -> DataFrame:
    """Risk score per book loan, with ``overflow`` when it cannot be stored."""
    raw = _raw_score()
    return loans.select(
        "loan_id",
        round_into(raw, SCORE_TYPE).alias("risk_score"),
        (raw.isNotNull() & round_into(raw, SCORE_TYPE).isNull()).alias("overflow"),
    )


def apply_risk_scores(loans: DataFrame, term: int | None = 360, loan_type=None, min_rate=None, max_rate=None) -> DataFrame:
    """The book with fresh scores on the selected loans (NULL included);
    other loans keep their stored score.  Adds ``selected``."""
    selected = F.coalesce(selection(term, loan_type, min_rate, max_rate), F.lit(False))
    return loans.withColumn("selected", selected).withColumn(
        "risk_score", F.when(F.col("selected"), risk_score_column()).otherwise(F.col("risk_score"))
    )


def risk_report(loans: DataFrame, term: int | None = 360, loan_type=None, min_rate=None, max_rate=None) -> DataFrame:
    """One report line per selected loan, ``N/A`` for a missing score."""
    score = risk_score_column()
    rows = loans.filter(selection(term, loan_type, min_rate, max_rate)).select(
        "loan_id", "interest_rate", "borrower_credit_score", score.alias("risk_score")
    )
    line = F.concat(
        F.lit("Processed Loan ID: "),
        text(F.col("loan_id")),
        F.lit(", Interest Rate: "),
        text(plain_number(F.col("interest_rate"))),
        F.lit(", Credit Score: "),
        text(F.col("borrower_credit_score")),
        F.lit(", Risk Score: "),
        F.coalesce(percent_field(F.col("risk_score")), F.lit("N/A")),
    )
    return rows.withColumn("report_line", line)
