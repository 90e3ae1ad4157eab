"""Loan eligibility screen over book loans.

Candidates are fixed-rate loans originated after the cut-off with an active,
non-delinquent status row and no modification flagged ``Y``.  Each candidate
row is one combination of the loan with one of its modification rows (or none),
one qualifying status row and one property row (or none); status dates are not
consulted, so old rows count and findings repeat per combination.  Every rule
that matches is reported; none gates another and nothing is written back.

The combinations are produced by equi-joins on ``loan_id``; adaptive
execution splits a loan whose child rows are heavily skewed.  The summary is
computed from per-loan counts and never builds the combinations.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.decimals import dec, observed
from loanbook.functions.findings import Check, Rule, emit_findings, fired
from loanbook.functions.text import percent_field, ts_literal
from loanbook.operators.valuation import ltv_ratio
from loanbook.policy import DEFAULT_POLICY, Policy

_LI = "Loan Ineligibility"

RULES = {
    "E02": Rule("E02", _LI, "Critical", "LTV", "LTV must be <= 97%", ""),
    "E03": Rule(
        "E03",
        _LI,
        "Critical",
        "Appraised Value",
        "Appraised Value is required to calculate LTV",
        "Appraised Value is missing or invalid.",
    ),
    "E04": Rule("E04", _LI, "Major", "Loan_Type", "Loan_Type must be Fixed-Rate", "Loan is an ARM"),
    "E05": Rule(
        "E05", _LI, "Major", "Balloon_Indicator", "Loan must not be a Balloon Mortgage", "Loan is a Balloon Mortgage"
    ),
    "E06": Rule(
        "E06",
        _LI,
        "Major",
        "Interest_Only_Indicator",
        "Loan must not be Interest-Only",
        "Loan is an Interest-Only Loan",
    ),
    "E07": Rule("E07", _LI, "Major", "Loan_Purpose", "Loan must not be government-insured", "Loan is government-insured"),
    "E08": Rule(
        "E08",
        _LI,
        "Minor",
        "Prepayment_Penalty_Indicator",
        "Loan must not have a prepayment penalty",
        "Loan has a prepayment penalty",
    ),
}
RULE_IDS = tuple(RULES)

_LOAN_COLS = [
    "loan_id",
    "original_upb",
    "loan_type",
    "balloon_indicator",
    "interest_only_indicator",
    "loan_purpose",
    "prepayment_penalty_indicator",
]


def _eligible_loans(loans: DataFrame, policy: Policy) -> DataFrame:
    return loans.filter(
        F.col("loan_type").isin(*policy.eligibility_loan_types)
        & (F.col("origination_date") > ts_literal(policy.eligibility_cutoff))
    ).select(*_LOAN_COLS)


def _qualifying_statuses(statuses: DataFrame) -> DataFrame:
    return statuses.filter((F.col("loan_status") == "Active") & (F.col("delinquency_flag") == "N")).select(
        "loan_id", "status_id"
    )


def _unmodified(flag):
    return flag.isNull() | (flag == "N")


def candidate_rows(
    loans: DataFrame,
    modifications: DataFrame,
    statuses: DataFrame,
    property_: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Candidate combinations with the loan attributes the rules read."""
    mods = modifications.select("loan_id", "modification_id", "modification_flag")
    props = property_.select("loan_id", "property_id", "property_value")
    base = _eligible_loans(loans, policy)
    return (
        base.join(_qualifying_statuses(statuses), "loan_id")
        .join(mods, "loan_id", "left")
        .filter(_unmodified(F.col("modification_flag")))
        .join(props, "loan_id", "left")
    )


def eligibility_candidates(
    loans: DataFrame,
    modifications: DataFrame,
    statuses: DataFrame,
    property_: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One row per candidate combination (loan, status, modification, property)."""
    return candidate_rows(loans, modifications, statuses, property_, policy).select(
        "loan_id", "status_id", "modification_id", "property_id", "property_value"
    )


def _rule_columns(policy: Policy) -> dict:
    value = F.col("property_value")
    adjusted = value * dec(policy.market_adjustment)
    upb_x100 = F.col("original_upb") * dec(100)
    limit = dec(policy.max_ltv)
    over = ((adjusted > 0) & (upb_x100 > adjusted * limit)) | ((adjusted < 0) & (upb_x100 < adjusted * limit))
    return {
        "E02": fired(over),
        "E03": value.isNull(),
        "E04": fired(F.col("loan_type") == "ARM"),
        "E05": fired(F.col("balloon_indicator") == "Y"),
        "E06": fired(F.col("interest_only_indicator") == "Y"),
        "E07": fired(F.col("loan_purpose") == "Government-Insured"),
        "E08": fired(F.col("prepayment_penalty_indicator") == "Y"),
    }


def eligibility_findings(
    candidates: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY, rule_ids=RULE_IDS
) -> DataFrame:
    """Findings over candidate rows; repeated combinations repeat findings."""
    flags = _rule_columns(policy)
    ltv = ltv_ratio(F.col("original_upb"), F.col("property_value") * dec(policy.market_adjustment))
    extra = {
        "E02": dict(
            observed=observed(ltv),
            message=F.concat(
                F.lit("Loan has an LTV of "), percent_field(ltv), F.lit("%, which exceeds the maximum allowed.")
            ),
        )
    }
    checks = [Check(RULES[r], flags[r], **extra.get(r, {})) for r in rule_ids]
    return emit_findings(candidates, checks, as_of)


def eligibility_summary(
    loans: DataFrame,
    modifications: DataFrame,
    statuses: DataFrame,
    property_: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Candidate rows, ineligible candidate rows and distinct ineligible loans.

    A loan contributes (qualifying statuses) x (unmodified modification rows,
    or 1 when it has none) x (property rows, or 1 when it has none) candidate
    rows.  The loan-level rules make all of them ineligible; otherwise only the
    property rows with an LTV or missing-value finding do.  All counts come
    from per-loan aggregates, so no combination is materialised.
    """
    flags = _rule_columns(policy)
    base = _eligible_loans(loans, policy).withColumn(
        "_loan_rule", flags["E04"] | flags["E05"] | flags["E06"] | flags["E07"] | flags["E08"]
    )
    n_status = _qualifying_statuses(statuses).groupBy("loan_id").agg(F.count(F.lit(1)).alias("_n_status"))
    mod_counts = modifications.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_n_mod"),
        F.count_if(_unmodified(F.col("modification_flag"))).alias("_n_mod_ok"),
    )
    props = property_.select("loan_id", "property_value").join(base.select("loan_id", "original_upb"), "loan_id")
    prop_counts = props.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("_n_prop"),
        F.count_if(flags["E02"] | flags["E03"]).alias("_n_prop_bad"),
    )
    per_loan = (
        base.join(n_status, "loan_id")
        .join(mod_counts, "loan_id", "left")
        .join(prop_counts, "loan_id", "left")
        .withColumns(
            {
                "_mods": F.when(F.coalesce(F.col("_n_mod"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("_n_mod_ok")),
                "_props": F.coalesce(F.col("_n_prop"), F.lit(1)),
                # no property row: one row with a missing value, which fires E03
                "_props_bad": F.coalesce(F.col("_n_prop_bad"), F.lit(1)),
            }
        )
        .withColumn("_rows", F.col("_n_status") * F.col("_mods") * F.col("_props"))
        .withColumn(
            "_bad_rows",
            F.col("_n_status")
            * F.col("_mods")
            * F.when(F.col("_loan_rule"), F.col("_props")).otherwise(F.col("_props_bad")),
        )
    )
    agg = per_loan.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("candidate_rows"),
        F.coalesce(F.sum("_bad_rows"), F.lit(0)).cast("long").alias("ineligible_rows"),
        F.count_if(F.col("_bad_rows") > 0).alias("ineligible_loans"),
    )
    return agg.withColumn(
        "status_text",
        F.format_string("Ineligibility checks completed: %d ineligible loans found.", F.col("ineligible_rows")),
    ).select("candidate_rows", "ineligible_rows", "ineligible_loans", "status_text")
