"""Targeted-refinance (GSE) eligibility of book loans.

Scope is the loans valued with method ``R``.  The checks run in order and the
first failure is the only finding of a loan: income documentation not
verified, then a credit score under the minimum, then no refinance document at
all.  Loans in scope without a finding are marked eligible; a mark is never
revoked.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.findings import Check, Rule, emit_findings, fired
from loanbook.policy import DEFAULT_POLICY, Policy

_GSE = "GSE Refinance Compliance"

RULES = {
    "G01": Rule(
        "G01",
        _GSE,
        "Critical",
        "Income_Documentation_Status",
        "Income must be verified for GSE Targeted Refinance eligibility",
        "Loan income documentation is not verified",
    ),
    "G02": Rule(
        "G02",
        _GSE,
        "Critical",
        "Borrower_Credit_Score",
        "Credit score must be greater than 680",
        "Borrower credit score below required threshold for GSE eligibility",
    ),
    "G03": Rule(
        "G03",
        _GSE,
        "Major",
        "Refinance_Documents",
        "Required refinance-related documents must be present",
        "Missing refinance documents for GSE eligibility",
    ),
}


def gse_checks(
    loans: DataFrame, documents: DataFrame, policy: Policy = DEFAULT_POLICY, scope_only: bool = False
) -> DataFrame:
    """Every book loan with ``in_scope`` and the three first-failure flags.

    With ``scope_only`` only the loans in scope are kept, which lets the
    method filter reach the Parquet scan (enough for the findings; the
    eligibility mark needs every loan).
    """
    if scope_only:
        loans = loans.filter(F.col("property_valuation_method") == policy.gse_valuation_method)
    has_docs = (
        documents.filter(F.col("loan_id").isNotNull())
        .groupBy(F.col("loan_id").alias("_d_id"))
        .agg(F.lit(True).alias("_has_docs"))
    )
    df = loans.join(has_docs, F.col("loan_id") == F.col("_d_id"), "left")
    in_scope = fired(F.col("property_valuation_method") == policy.gse_valuation_method)
    df = df.withColumn("in_scope", in_scope)
    df = df.withColumn(
        "fires_G01",
        F.col("in_scope")
        & fired(
            F.col("income_documentation_status").isNotNull()
            & (F.col("income_documentation_status") != policy.gse_income_status)
        ),
    )
    df = df.withColumn(
        "fires_G02",
        F.col("in_scope") & ~F.col("fires_G01") & fired(F.col("borrower_credit_score") < policy.gse_min_credit_score),
    )
    return df.withColumn(
        "fires_G03",
        F.col("in_scope") & ~F.col("fires_G01") & ~F.col("fires_G02") & F.col("_has_docs").isNull(),
    )


def gse_findings(
    checked: DataFrame, as_of: datetime, rule_ids=("G01", "G02", "G03")
) -> DataFrame:
    checks = {
        "G01": Check(RULES["G01"], F.col("fires_G01")),
        "G02": Check(RULES["G02"], F.col("fires_G02"), observed=F.col("borrower_credit_score")),
        "G03": Check(RULES["G03"], F.col("fires_G03")),
    }
    scoped = checked.filter(F.col("in_scope"))
    return emit_findings(scoped, [checks[r] for r in rule_ids], as_of)


def gse_mark_eligible(checked: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The book's eligibility status after the check (one row per loan)."""
    passed = F.col("in_scope") & ~(F.col("fires_G01") | F.col("fires_G02") | F.col("fires_G03"))
    return checked.withColumn(
        "eligibility_status",
        F.when(passed, F.lit(policy.gse_eligible_status)).otherwise(F.col("eligibility_status")),
    )
