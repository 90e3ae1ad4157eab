"""Foreclosure-cost and valuation-method compliance of book loans.

Costs are filtered to the loans in scope with a semi join before they are
aggregated, so only the foreclosure loans' costs are shuffled; the per
(loan, type) totals combine map-side, so one loan with very many cost rows does
not load a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.findings import Check, Rule, emit_findings
from loanbook.functions.text import plain_number
from loanbook.policy import DEFAULT_POLICY, Policy

_FCC = "Foreclosure Cost Compliance"
_FCV = "Foreclosure Completion Validation"

ACTIVE = "Active"
COMPLETED = "Foreclosure Completed"

RULES = {
    "F02": Rule("F02", _FCC, "Critical", "{cost_type}", "Total cost must not exceed 10000", ""),
    "F03": Rule("F03", _FCC, "Major", "{cost_type}", "Required foreclosure cost type is missing", ""),
    "F04": Rule(
        "F04",
        _FCV,
        "Critical",
        "Cost_Status",
        "All foreclosure costs must be fully paid before foreclosure completion",
        "Unpaid foreclosure costs found for Loan",
    ),
    "F05": Rule(
        "F05",
        _FCV,
        "Critical",
        "Cost_Status",
        "No foreclosure costs found, but foreclosure marked as completed",
        "Foreclosure completion check failed",
    ),
    "F06": Rule(
        "F06",
        "Foreclosure Compliance",
        "Critical",
        "Foreclosure Costs",
        "Loans in foreclosure require appraisal, legal, and maintenance costs",
        "Missing required foreclosure costs for compliance",
    ),
    "M01": Rule(
        "M01",
        "Data Validation",
        "Critical",
        "Property_Valuation_Method",
        "Must be A, C, P, R, W, or O",
        "Invalid property valuation method",
    ),
}


# The cost-side id lists of the semi and anti joins are made distinct first:
# a distinct is an aggregate, so a loan with very many cost rows is combined
# map-side instead of reaching one join task as raw rows (adaptive execution
# can split only the loan side of such joins).


def _with_status(loans: DataFrame, status: str) -> DataFrame:
    return loans.filter(F.col("foreclosure_status") == status).select("loan_id")


def foreclosure_cost_totals(loans: DataFrame, costs: DataFrame) -> DataFrame:
    """Total cost per active foreclosure and cost type, over all statuses.

    The costs are summed before they meet the loans: partial sums combine a
    loan with very many cost rows map-side, so no raw cost rows are shuffled
    on the loan id.
    """
    active = _with_status(loans, ACTIVE)
    totals = (
        costs.filter(F.col("cost_type").isNotNull())
        .groupBy("loan_id", "cost_type")
        .agg(
            F.sum("cost_amount").cast(T.DecimalType(22, 2)).alias("total_cost"),
            F.count(F.lit(1)).alias("cost_rows"),
        )
    )
    return totals.join(active, "loan_id", "left_semi")


def foreclosure_cost_over_cap(totals: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """a cost type's total above the cap; the field is the cost type."""
    cap = F.lit(policy.cost_cap).cast(T.DecimalType(12, 2))
    check = Check(
        RULES["F02"],
        F.coalesce(F.col("total_cost") > cap, F.lit(False)),
        observed=F.col("total_cost"),
        field_name=F.col("cost_type"),
        message=F.concat(F.lit('Total foreclosure cost for type "'), F.col("cost_type"), F.lit('" exceeds limit')),
    )
    findings = emit_findings(totals, [check], as_of)
    cap_text = plain_number(cap)
    return findings.withColumn(
        "validation_rule", F.concat(F.lit("Total cost must not exceed "), cap_text)
    )


def foreclosure_cost_type_missing(
    loans: DataFrame, costs: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """F03 (optional): an active foreclosure lacks a cost of a required type.

    Each active loan is paired with the fixed list of required types (a
    literal array, so the pairing is a bounded ``explode``, not a join).
    """
    required = F.array(*[F.lit(t) for t in policy.required_cost_types])
    wanted = _with_status(loans, ACTIVE).select("loan_id", F.explode(required).alias("cost_type"))
    present = (
        costs.select("loan_id", "cost_type").filter(F.col("cost_type").isin(*policy.required_cost_types)).distinct()
    )
    missing = wanted.join(present, ["loan_id", "cost_type"], "left_anti")
    check = Check(
        RULES["F03"],
        F.lit(True),
        field_name=F.col("cost_type"),
        message=F.concat(F.lit('No cost found for type "'), F.col("cost_type"), F.lit('"')),
    )
    return emit_findings(missing, [check], as_of)


def completed_with_unpaid_costs(loans: DataFrame, costs: DataFrame, as_of: datetime) -> DataFrame:
    """F04 (optional): a completed foreclosure has a cost not paid."""
    unpaid = (
        costs.filter(F.col("cost_status").isNotNull() & (F.col("cost_status") != "Paid")).select("loan_id").distinct()
    )
    hits = _with_status(loans, COMPLETED).join(unpaid, "loan_id", "left_semi")
    return emit_findings(hits, [Check(RULES["F04"], F.lit(True))], as_of)


def completed_without_costs(loans: DataFrame, costs: DataFrame, as_of: datetime) -> DataFrame:
    """F05 (optional): a completed foreclosure has no cost rows at all."""
    hits = _with_status(loans, COMPLETED).join(costs.select("loan_id").distinct(), "loan_id", "left_anti")
    return emit_findings(hits, [Check(RULES["F05"], F.lit(True))], as_of)


def required_pending_cost_missing(
    loans: DataFrame, costs: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """an active foreclosure has no pending cost of any required type."""
    pending = costs.filter(
        (F.col("cost_status") == "Pending") & F.col("cost_type").isin(*policy.required_cost_types)
    ).select("loan_id").distinct()
    hits = _with_status(loans, ACTIVE).join(pending, "loan_id", "left_anti")
    return emit_findings(hits, [Check(RULES["F06"], F.lit(True))], as_of)


def invalid_valuation_method(loans: DataFrame, codes: DataFrame, as_of: datetime) -> DataFrame:
    """M01: the valuation method is NULL or not a known code.

    The anti join keeps loans whose method is NULL, since NULL matches no code.
    """
    known = codes.select(F.col("valuation_code").alias("property_valuation_method")).filter(
        F.col("property_valuation_method").isNotNull()
    )
    hits = loans.select("loan_id", "property_valuation_method").join(known, "property_valuation_method", "left_anti")
    return emit_findings(hits, [Check(RULES["M01"], F.lit(True))], as_of)
