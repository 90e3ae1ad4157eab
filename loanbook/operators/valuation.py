"""Collateral valuation and the derived ratios (LTV, DTI, market rate).

The appraised value of a property is the plain mean of ``sale_price +
adjustments`` over all of its comparable sales, and it is NULL as soon as one
comparable has a missing term.  It is computed as an aggregate on
``property_id`` whose sum and count combine map-side, so a property that holds
a large share of all comparables costs no more than any other key.

Thresholds are tested exactly: the mean is carried as its decimal sum and
count, and ``upb * 100 / (sum * mca / n) > limit`` is evaluated as a
cross-multiplied decimal comparison.  Division happens once, for display.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.decimals import RATIO, dec, ratio, round_into
from loanbook.policy import DEFAULT_POLICY, Policy

SUM_TYPE = T.DecimalType(24, 2)
COUNT_TYPE = T.DecimalType(12, 0)
DEN_TYPE = T.DecimalType(28, 4)
DTI_TYPE = T.DecimalType(5, 2)


def comparable_stats(comparables: DataFrame) -> DataFrame:
    """Per property: sum of sale price plus adjustment, number of comparables,
    and whether every comparable had both terms."""
    term = F.col("sale_price") + F.col("adjustments")
    return comparables.groupBy("property_id").agg(
        F.sum(term).cast(SUM_TYPE).alias("comp_sum"),
        F.count(F.lit(1)).alias("comp_n"),
        (F.count(term) == F.count(F.lit(1))).alias("comp_complete"),
    )


def _adjusted(sum_col: Column, n_col: Column, mca: Decimal) -> Column:
    return (sum_col * dec(mca)).cast(DEN_TYPE)


def appraised_value(comparables: DataFrame) -> DataFrame:
    """Appraised value per property (mean of price plus adjustment).

    Columns: property_id, appraised_value decimal(38,10), comparable_count.
    """
    s = comparable_stats(comparables)
    return s.select(
        "property_id",
        F.when(F.col("comp_complete"), ratio(F.col("comp_sum"), F.col("comp_n").cast(COUNT_TYPE))).alias(
            "appraised_value"
        ),
        F.col("comp_n").alias("comparable_count"),
    )


def adjusted_value(comparables: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Appraised value times the market-conditions adjustment, per property."""
    s = comparable_stats(comparables)
    n = F.col("comp_n").cast(COUNT_TYPE)
    return s.select(
        "property_id",
        F.when(F.col("comp_complete"), ratio(F.col("comp_sum"), n)).alias("appraised_value"),
        F.when(F.col("comp_complete"), ratio(_adjusted(F.col("comp_sum"), n, policy.market_adjustment), n)).alias(
            "adjusted_value"
        ),
    )


def ltv_ratio(amount: Column, adjusted: Column) -> Column:
    """``amount * 100 / adjusted`` as decimal(38,10); NULL for a zero divisor."""
    return F.try_divide(amount * dec(100), adjusted.try_cast(T.DecimalType(28, 10))).try_cast(RATIO)


def ltv_exceeds(amount: Column, value_sum: Column, value_n: Column, limit: Decimal, mca: Decimal) -> Column:
    """Exact ``amount*100 / (value_sum*mca/value_n) > limit``.

    Cross-multiplied, so no rounding can move a loan across the limit.  A
    negative value makes the ratio negative, which flips the inequality.
    """
    a = amount * dec(100) * value_n.cast(COUNT_TYPE)
    b = (value_sum * dec(mca)).cast(DEN_TYPE) * dec(limit)
    return ((b > 0) & (a > b)) | ((b < 0) & (a < b))


def ltv_above(amount: Column, value_sum: Column, value_n: Column, bound: Column, mca: Decimal) -> Column:
    """Exact ``bound < amount*100 / (value_sum*mca/value_n)`` for a column bound."""
    a = amount * dec(100) * value_n.cast(COUNT_TYPE)
    b = (value_sum * dec(mca)).cast(DEN_TYPE)
    return ((b > 0) & (bound * b < a)) | ((b < 0) & (bound * b > a))


def property_per_loan(property_: DataFrame) -> DataFrame:
    """One row per loan id: number of property rows and, when unique, its id."""
    return property_.filter(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("prop_rows"),
        F.min("property_id").alias("prop_id"),
    )


def collateral_valuation(
    staging: DataFrame, property_: DataFrame, comparables: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per staged row and matching property row: appraised value, adjusted
    value and LTV on the original balance.

    A loan with two property rows gives two rows; one with none gives one row
    with NULLs.  The staged LTV is not used.
    """
    vals = adjusted_value(comparables, policy)
    props = property_.select(F.col("loan_id").alias("_p_loan"), "property_id")
    joined = staging.select("loan_id", "original_upb").join(
        props, F.col("loan_id") == F.col("_p_loan"), "left"
    ).join(vals, "property_id", "left")
    return joined.select(
        "loan_id",
        "property_id",
        "appraised_value",
        "adjusted_value",
        ltv_ratio(F.col("original_upb"), F.col("adjusted_value")).alias("ltv"),
    )


def loan_to_value(
    staging: DataFrame, property_: DataFrame, comparables: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """LTV of staged rows whose loan has exactly one property row.

    ``zero_divisor`` marks an adjusted value of 0, for which the LTV is NULL.
    """
    props = property_per_loan(property_).filter(F.col("prop_rows") == 1)
    vals = adjusted_value(comparables, policy).withColumnRenamed("property_id", "prop_id")
    joined = staging.select("loan_id", "original_upb").join(props, "loan_id").join(vals, "prop_id", "left")
    return joined.select(
        "loan_id",
        F.col("prop_id").alias("property_id"),
        "original_upb",
        "adjusted_value",
        ltv_ratio(F.col("original_upb"), F.col("adjusted_value")).alias("ltv"),
        F.coalesce(F.col("adjusted_value") == 0, F.lit(False)).alias("zero_divisor"),
    )


def stated_value_ltv(loans: DataFrame, property_: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligibility LTV: the property's stated value times the adjustment.

    One row per book loan and matching property row (NULLs when none).
    """
    props = property_.select(F.col("loan_id").alias("_p_loan"), "property_id", "property_value")
    joined = loans.select("loan_id", "original_upb").join(props, F.col("loan_id") == F.col("_p_loan"), "left")
    adjusted = (F.col("property_value") * dec(policy.market_adjustment)).cast(RATIO)
    return joined.select(
        "loan_id",
        "property_id",
        "property_value",
        adjusted.alias("adjusted_value"),
        ltv_ratio(F.col("original_upb"), adjusted).alias("ltv"),
    )


def dti_value(debt: Column, income: Column) -> Column:
    """``debt * 100 / income`` rounded half away from zero to 2 decimals,
    before it is fitted to decimal(5,2); NULL unless income > 0."""
    raw = F.try_divide(debt * dec(100), income)
    return F.when(income > 0, F.round(raw, 2))


def debt_to_income(borrower: DataFrame) -> DataFrame:
    """Computed DTI per borrower row; ``overflow`` when it exceeds decimal(5,2)."""
    raw = dti_value(F.col("monthly_debt"), F.col("monthly_income"))
    return borrower.select(
        "borrower_id",
        "loan_id",
        round_into(raw, DTI_TYPE).alias("dti"),
        (raw.isNotNull() & round_into(raw, DTI_TYPE).isNull()).alias("overflow"),
    )


def latest_market_rate(rates: DataFrame) -> DataFrame:
    """Rate on the latest-dated row per (rate_type, rate_term).

    Future-dated rows win too, and a NULL rate on that row is returned as
    NULL.  The table has a fixed, small number of (type, term) pairs.
    """
    return rates.filter(F.col("effective_date").isNotNull()).groupBy("rate_type", "rate_term").agg(
        F.max_by("current_rate", "effective_date").alias("current_rate"),
        F.max("effective_date").alias("effective_date"),
    )
