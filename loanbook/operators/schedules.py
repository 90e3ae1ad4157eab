"""What loans repay month by month, from their terms and modifications.

Months are counted through (12 a year).  A balance repaid in n equal payments
at the monthly rate i is, after k of them, the fraction ((1+i)^n - (1+i)^k) /
((1+i)^n - 1) of what it was, so no loan is followed from month to month.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.findings import fired
from loanbook.operators.servicing import with_current_terms

# Loans in these statuses repay nothing any more.
ENDED = ("Paid Off", "Foreclosed")


def _month(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _date(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def _term(years_or_months: Column) -> Column:
    """In months; terms up to 50 are years."""
    return F.when(years_or_months <= 50, years_or_months * 12).otherwise(years_or_months)


def _left(rate: Column, payments: Column, made: Column) -> Column:
    """The part of a balance left after some of its equal monthly payments, at a yearly rate in percent."""
    growth = 1 + rate / 1200
    whole = F.pow(growth, payments)
    return F.when(payments <= made, 0.0).when(rate == 0, 1 - made / payments).otherwise((whole - F.pow(growth, made)) / (whole - 1))


def latest_origination(loans: DataFrame) -> datetime | None:
    return loans.agg(F.max("origination_date")).first()[0]


def scheduled_balance_gap(loans: DataFrame, modifications: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Stored balance against what the schedule leaves after the month of ``as_of``.

    A loan's modifications are folded in order, each one restarting the
    schedule with its balance and rate over the months left.  ``as_of`` is the
    book's latest origination date unless given.  Loans without a schedule
    (balloon, interest only, missing terms) have NULLs.
    """
    as_of = as_of or latest_origination(loans)
    in_time = _month(F.col("modification_date")) <= _month(F.lit(as_of))
    applied = modifications.filter((F.col("modification_flag") == "Y") & in_time)
    changes = applied.groupBy("loan_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "modification_date",
                    "modification_id",
                    _month(F.col("modification_date")).alias("month"),
                    F.col("modified_upb").cast("double").alias("upb"),
                    F.col("modified_interest_rate").cast("double").alias("rate"),
                    F.coalesce(F.col("principal_forgiveness").cast("double"), F.lit(0.0)).alias("forgiven"),
                )
            )
        ).alias("changes")
    )
    first, last = F.col("first_month"), F.col("last_month")

    def after(state: Column, month: Column) -> Column:
        """The balance after a month's payment."""
        since = F.greatest(state["month"], first - 1)
        return state["balance"] * _left(state["rate"], last - since, F.greatest(month, first - 1) - since)

    def changed(state: Column, change: Column) -> Column:
        balance = F.coalesce(change["upb"], F.greatest(after(state, change["month"]) - change["forgiven"], F.lit(0.0)))
        new = F.struct(balance.alias("balance"), F.coalesce(change["rate"], state["rate"]).alias("rate"), change["month"].alias("month"))
        return F.when(change["month"] < last, new).otherwise(state)

    start = F.struct(F.col("original_upb").cast("double").alias("balance"), F.col("interest_rate").cast("double").alias("rate"), (first - 1).alias("month"))
    no_schedule = fired(F.col("balloon_indicator") == "Y") | fired(F.col("interest_only_indicator") == "Y")
    has_terms = F.col("original_upb").isNotNull() & F.col("interest_rate").isNotNull() & (F.col("loan_term") > 0)
    terms = loans.withColumn("first_month", _month(F.col("first_payment_date"))).withColumn("last_month", first + _term(F.col("loan_term")) - 1)
    state = F.aggregate(F.coalesce("changes", F.array().cast(changes.schema["changes"].dataType)), start, changed)
    balance = after(F.col("state"), _month(F.lit(as_of)))
    out = terms.join(changes, "loan_id", "left").withColumn("state", state).withColumn("scheduled_upb", F.when(~no_schedule & has_terms, balance))
    return out.select("loan_id", "current_upb", "scheduled_upb", (F.col("current_upb").cast("double") - F.col("scheduled_upb")).alias("gap"))


def _paying(loans: DataFrame, modifications: DataFrame, statuses: DataFrame) -> DataFrame:
    current = with_current_terms(loans, modifications, statuses)
    return current.filter(~fired(F.col("loan_status").isin(*ENDED)))


def _has_terms() -> Column:
    known = F.col("current_rate").isNotNull() & F.col("first_payment_date").isNotNull()
    return known & F.coalesce((F.col("current_upb") > 0) & (F.col("loan_term") > 0), F.lit(False))


def pool_cash_flows(loans: DataFrame, modifications: DataFrame, statuses: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Principal and interest that each pool can expect, month by month after ``as_of``.

    Payments are in proportion to the balance, so loans of one pool with equal
    rate and months left are summed first and their schedule is laid out once.
    Loans past their term repay everything in the next month.
    """
    now = _month(F.lit(as_of or latest_origination(loans)))
    first = _month(F.col("first_payment_date"))
    before = F.greatest(now, first - 1)
    left = first + _term(F.col("loan_term")) - 1 - before
    alike = (
        _paying(loans, modifications, statuses)
        .filter(_has_terms())
        .groupBy("reference_pool_id", "current_rate", F.when(left > 0, before).otherwise(now).alias("before"), F.greatest(left, F.lit(1)).alias("payments"))
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("current_upb").cast("double").alias("upb"))
    )
    rate, payments, nth = F.col("current_rate").cast("double"), F.col("payments"), F.col("nth")
    balance = F.col("upb") * _left(rate, payments, nth - 1)
    paid = alike.withColumn("nth", F.explode(F.sequence(F.lit(1), payments))).select(
        "reference_pool_id",
        _date(F.col("before") + nth).alias("month"),
        "loans",
        (balance - F.col("upb") * _left(rate, payments, nth)).alias("principal"),
        (balance * rate / 1200).alias("interest"),
    )
    return paid.groupBy("reference_pool_id", "month").agg(*[F.sum(c).alias(c) for c in ("loans", "principal", "interest")])


def loans_without_cash_flow(loans: DataFrame, modifications: DataFrame, statuses: DataFrame) -> DataFrame:
    """Loans that should repay but are missing from :func:`pool_cash_flows`, with the terms that they lack."""
    lacks = {
        "current_rate": F.col("current_rate").isNull(),
        "first_payment_date": F.col("first_payment_date").isNull(),
        "current_upb": ~F.coalesce(F.col("current_upb") > 0, F.lit(False)),
        "loan_term": ~F.coalesce(F.col("loan_term") > 0, F.lit(False)),
    }
    missing = F.array_compact(F.array(*[F.when(lack, F.lit(name)) for name, lack in lacks.items()]))
    return _paying(loans, modifications, statuses).filter(~_has_terms()).select("loan_id", "reference_pool_id", missing.alias("missing"))
