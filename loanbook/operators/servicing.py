"""The book as servicers and portfolio managers see it.

Child tables are aggregated per loan before they meet the book, so a loan with
very many rows is combined map-side and no table multiplies another's figures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.findings import fired
from loanbook.schemas import MONEY

TOTAL = "decimal(22,2)"


def _latest(value: Column, date: str, key: str) -> Column:
    """``value`` of the row with the latest date, then the greatest key; NULL dates are earliest."""
    return F.max_by(value, F.struct(date, key))


def _terms(modifications: DataFrame) -> DataFrame:
    """Per loan: rate and balance of its latest modification flagged ``Y``, and all principal forgiven."""
    return modifications.filter(F.col("modification_flag") == "Y").groupBy("loan_id").agg(
        _latest(F.struct("modified_interest_rate", "modified_upb"), "modification_date", "modification_id").alias("terms"),
        F.sum("principal_forgiveness").alias("forgiven"),
    )


def _status(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("loan_id").agg(
        _latest(F.struct("loan_status", "delinquency_flag"), "status_date", "status_id").alias("status")
    )


def _in_force() -> dict[str, Column]:
    """Rate and balance as modified, else the loan's own."""
    return {
        "current_rate": F.coalesce("terms.modified_interest_rate", "interest_rate"),
        "current_upb": F.coalesce("terms.modified_upb", "own_upb").cast(MONEY),
    }


def with_current_terms(loans: DataFrame, modifications: DataFrame, statuses: DataFrame) -> DataFrame:
    """The loans with their ``current_rate``, ``current_upb`` and latest ``loan_status``, as in :func:`loan_servicing_position`."""
    joined = loans.withColumnRenamed("current_upb", "own_upb").join(_terms(modifications), "loan_id", "left").join(_status(statuses), "loan_id", "left")
    return joined.withColumns({**_in_force(), "loan_status": F.col("status.loan_status")}).drop("terms", "forgiven", "status", "own_upb")


def loan_servicing_position(
    loans: DataFrame, modifications: DataFrame, statuses: DataFrame, costs: DataFrame, documents: DataFrame
) -> DataFrame:
    """One row per book loan: terms in force, latest status, unpaid costs, number of documents.

    The latest modification flagged ``Y`` sets rate and balance; where it holds
    NULL, or there is none, the loan's own values stand.
    """
    unpaid = costs.filter(F.col("cost_status") != "Paid").groupBy("loan_id").agg(F.sum("cost_amount").alias("unpaid"))
    filed = documents.groupBy("loan_id").agg(F.count(F.lit(1)).alias("filed"))
    own = loans.select("loan_id", "interest_rate", F.col("current_upb").alias("own_upb"))
    joined = reduce(lambda df, facts: df.join(facts, "loan_id", "left"), (_terms(modifications), _status(statuses), unpaid, filed), own)

    def total(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(TOTAL)

    return joined.select(
        "loan_id",
        *[value.alias(name) for name, value in _in_force().items()],
        total("forgiven").alias("principal_forgiven"),
        "status.loan_status",
        "status.delinquency_flag",
        total("unpaid").alias("unpaid_costs"),
        F.coalesce("filed", F.lit(0)).cast("long").alias("documents"),
    )


def month_end_spans(loans: DataFrame, statuses: DataFrame) -> DataFrame:
    """Which status book loans hold at the end of each month: from ``month`` on, up to but without ``until``.

    ``until`` is NULL for a status that still holds.  ``status`` has the
    loan_status and delinquency_flag; ``upb`` is the loan's original balance.
    """
    month = F.trunc("status_date", "month")
    until = F.lead("month").over(Window.partitionBy("loan_id").orderBy("month"))
    return (
        statuses.filter(F.col("status_date").isNotNull())
        .groupBy("loan_id", month.alias("month"))
        .agg(_latest(F.struct("loan_status", "delinquency_flag"), "status_date", "status_id").alias("status"))
        .join(loans.select("loan_id", F.col("original_upb").alias("upb")), "loan_id")
        .withColumn("until", until)
    )


def monthly_portfolio_status(loans: DataFrame, statuses: DataFrame) -> DataFrame:
    """Loans and balances per month end and status, from the first month with a status to the last.

    A loan enters a status in one month and leaves it in the month of its next
    status.  Only these changes are summed, and then accumulated per status, so
    loans are never repeated for each month they stay.
    """
    changes = month_end_spans(loans, statuses).select(
        "status.loan_status",
        fired(F.col("status.delinquency_flag") == "Y").cast("long").alias("late"),
        "upb",
        F.explode(
            F.array(F.struct("month", F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
        ).alias("at"),
    ).filter(F.col("at.month").isNotNull())
    sign = F.col("at.sign")
    figures = {
        "loans": F.sum(sign),
        "delinquent_loans": F.sum(sign * F.col("late")),
        "with_upb": F.sum(F.when(F.col("upb").isNotNull(), sign).otherwise(0)),
        "original_upb": F.sum(F.coalesce(sign * F.col("upb"), F.lit(0))).cast(TOTAL),
    }
    monthly = changes.groupBy("loan_status", F.col("at.month").alias("month")).agg(*[f.alias(n) for n, f in figures.items()])
    # One small row per month and status; months without changes are filled in
    # up to the status's next change, or to the last month of all.
    by_status = Window.partitionBy("loan_status").orderBy("month")
    last_month = monthly.agg(F.max("month")).scalar()
    held = monthly.select(
        "loan_status",
        "month",
        F.coalesce(F.add_months(F.lead("month").over(by_status), -1), last_month).alias("held_until"),
        *[F.sum(n).over(by_status).alias(n) for n in figures],
    )
    return held.filter(F.col("loans") > 0).select(
        F.explode(F.sequence("month", "held_until", F.expr("interval 1 month"))).alias("month"),
        "loan_status",
        "loans",
        "delinquent_loans",
        F.when(F.col("with_upb") > 0, F.col("original_upb")).cast(TOTAL).alias("original_upb"),
    )
