"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``NAME.sql`` file beside the operators computes the result of the job of
the same name over the loan-book tables registered as views under their
table names; jobs of a single rule restrict the findings of all rules.  The
tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources

# Jobs that return the findings of one rule, by the job with those of all rules.
RULES = {
    "ingestion_findings": {
        "missing_property": "I01",
        "missing_appraised_value": "I02",
        "ltv_over_limit": "I03",
        "missing_borrower": "I04",
        "invalid_income": "I05",
        "dti_mismatch": "I06",
        "dti_cap_high_score": "I07",
        "dti_cap_medium_score": "I08",
        "dti_cap_low_score": "I09",
        "dti_cap_lowest_score": "I10",
        "missing_market_rate": "I11",
        "rate_over_spread": "I12",
        "fixed_rate_band": "I13",
        "arm_rate_band": "I14",
        "term_out_of_range": "I15",
        "credit_score_range": "I16",
        "co_borrower_score_range": "I17",
        "payment_before_origination": "I18",
        "cltv_below_ltv": "I19",
        "first_time_buyer_purpose": "I20",
        "unmapped_refinance": "I21",
    },
    "gse_refinance_findings": {
        "gse_income_unverified": "G01",
        "gse_low_credit_score": "G02",
        "gse_missing_documents": "G03",
    },
    "eligibility_findings": {
        "ineligible_ltv": "E02",
        "ineligible_missing_value": "E03",
        "ineligible_arm": "E04",
        "ineligible_balloon": "E05",
        "ineligible_interest_only": "E06",
        "ineligible_government_insured": "E07",
        "ineligible_prepayment_penalty": "E08",
    },
}


def oracle_queries() -> dict[str, str]:
    """Map job name to its SQL text."""
    files = resources.files("loanbook.operators").iterdir()
    out = {item.name[:-4]: item.read_text() for item in files if item.name.endswith(".sql")}
    for findings, rules in RULES.items():
        for job, rule in rules.items():
            out[job] = f"SELECT * FROM (\n{out[findings]}\n) AS findings WHERE rule_id = '{rule}'"
    # The job of the ARM rule looks at adjustable-rate loans too.
    out["ineligible_arm"] = out["ineligible_arm"].replace("loan_type IN ('Fixed')", "loan_type IN ('Fixed', 'ARM')")
    return dict(sorted(out.items()))
