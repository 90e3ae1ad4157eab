"""The book against the market: rates at origination, falling property values, missing appraisals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.decimals import dec
from loanbook.functions.findings import fired
from loanbook.operators.valuation import appraised_value, comparable_stats, ltv_exceeds, property_per_loan
from loanbook.policy import DEFAULT_POLICY, Policy

ADJUSTMENTS = tuple(Decimal(a) for a in ("1.00", "0.95", "0.90", "0.80", "0.70"))


def origination_rate_spread(loans: DataFrame, rates: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each loan's rate less the market rate in force when it was originated.

    Every market rate holds until the next one of its type and term, so a loan
    meets one rate at most.  Rates that are NULL hold too and give NULL.
    """
    following = F.lead("effective_date").over(Window.partitionBy("rate_type", "rate_term").orderBy("effective_date"))
    periods = rates.select(
        "rate_type", "rate_term", F.col("current_rate").alias("market_rate"), "effective_date", following.alias("_until")
    )
    originated = F.col("origination_date")
    in_force = (
        (F.col("loan_type") == F.col("rate_type"))
        & (F.col("loan_term") == F.col("rate_term"))
        & (originated >= F.col("effective_date"))
        & (F.col("_until").isNull() | (originated < F.col("_until")))
    )
    spread = F.col("interest_rate") - F.col("market_rate")
    return (
        loans.select("loan_id", "interest_rate", "loan_type", "loan_term", "origination_date")
        .join(periods, in_force, "left")
        .select(
            "loan_id",
            "interest_rate",
            "market_rate",
            "effective_date",
            spread.cast("decimal(6,3)").alias("spread"),
            (spread > dec(policy.rate_spread)).alias("over_limit"),
        )
    )


def collateral_stress_test(
    loans: DataFrame,
    property_: DataFrame,
    comparables: DataFrame,
    adjustments: tuple[Decimal, ...] = ADJUSTMENTS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Per pool and market adjustment: loans whose current balance exceeds the LTV limit.

    A loan is covered if it has one property, appraised above 0, and a balance.
    All adjustments are counted in one pass over the book.
    """
    values = comparable_stats(comparables).filter(F.col("comp_complete") & (F.col("comp_sum") > 0))
    collateral = (
        property_per_loan(property_)
        .filter(F.col("prop_rows") == 1)
        .join(values, F.col("prop_id") == F.col("property_id"))
        .select("loan_id", "comp_sum", "comp_n")
    )
    upb = F.col("current_upb")
    covered = F.col("comp_sum").isNotNull() & upb.isNotNull()
    over = [fired(ltv_exceeds(upb, F.col("comp_sum"), F.col("comp_n"), policy.max_ltv, a)) for a in adjustments]
    pools = (
        loans.select("loan_id", "reference_pool_id", "current_upb")
        .join(collateral, "loan_id", "left")
        .groupBy("reference_pool_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(covered).alias("covered_loans"),
            *[F.count_if(o).alias(f"_loans_{i}") for i, o in enumerate(over)],
            *[F.sum(F.when(o, upb)).alias(f"_upb_{i}") for i, o in enumerate(over)],
        )
    )
    stressed = [
        F.struct(
            dec(a, 3, 2).alias("adjustment"),
            F.col(f"_loans_{i}").alias("loans_over"),
            F.coalesce(F.col(f"_upb_{i}"), F.lit(0)).cast("decimal(22,2)").alias("upb_over"),
        )
        for i, a in enumerate(adjustments)
    ]
    return pools.select("reference_pool_id", "loans", "covered_loans", F.inline(F.array(*stressed))).select(
        "adjustment", "reference_pool_id", "loans", "covered_loans", "loans_over", "upb_over"
    )


def estimated_values(
    property_: DataFrame, comparables: DataFrame, book: DataFrame, staged: DataFrame, prior_value: float = 250_000.0
) -> DataFrame:
    """An estimate for every property, learned from the appraisals of others.

    The median ratio of appraised value to what is known of a property turns
    its stated value into an estimate; without one, its loan's balance over the
    combined LTV, then the balance alone, then the median value.  (A loan's own
    LTV isn't used, as it may come from the property's comparables.)

    Properties are split in halves by their id, and each half is estimated with
    the other's ratios, so every estimate is a held-out one.  ``prior_value`` is
    the estimate where nothing is known and the other half has no appraisal.
    """
    upb, cltv = F.col("original_upb").cast("double"), F.col("cltv").cast("double")
    columns = ["loan_id", "original_upb", "cltv"]
    balances = book.select(columns).unionByName(staged.select(columns)).groupBy("loan_id").agg(
        F.max(F.when((upb > 0) & (cltv > 0), upb * 100 / cltv)).alias("by_cltv"),
        F.max(F.when(upb > 0, upb)).alias("by_balance"),
    )
    stated = F.col("property_value").cast("double")
    known = (
        property_.select(
            "property_id",
            "loan_id",
            F.when(stated > 0, stated).alias("by_statement"),
            (F.crc32(F.col("property_id").cast("binary")) % 2).alias("half"),
        )
        .join(balances, "loan_id", "left")
        .join(appraised_value(comparables), "property_id", "left")
    )
    evidence = ("by_statement", "by_cltv", "by_balance")
    value = F.col("appraised_value").cast("double")
    learned = known.filter(value > 0).groupBy((1 - F.col("half")).alias("half")).agg(
        *[F.percentile_approx(value / F.col(e), 0.5).alias(f"{e}_ratio") for e in evidence],
        F.percentile_approx(value, 0.5).alias("median_value"),
    )
    estimates = [F.col(e) * F.coalesce(F.col(f"{e}_ratio"), F.lit(1.0)) for e in evidence]
    return known.join(F.broadcast(learned), "half", "left").select(
        "property_id",
        "appraised_value",
        F.coalesce(*estimates, F.col("median_value"), F.lit(prior_value)).alias("estimated_value"),
    )


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """How far held-out estimates lie from the appraised values, as shares of these."""
    value = F.col("appraised_value").cast("double")
    error = F.abs(F.col("estimated_value") / value - 1)
    return estimates.filter(value > 0).agg(
        F.count(F.lit(1)).alias("properties"),
        F.percentile_approx(error, 0.5).alias("median_error"),
        F.avg((error <= 0.1).cast("double")).alias("within_tenth"),
    )
