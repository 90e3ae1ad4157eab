"""Hand-worked cases of the book checks: targeted refinance, foreclosure
costs, eligibility and risk scoring.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from builders import D, frame, tables
from loanbook.operators import audits, eligibility, foreclosure, refinance, risk
from loanbook.policy import DEFAULT_CONTEXT
from loanbook.schemas import LOAN_REFERENCES

AS_OF = DEFAULT_CONTEXT.as_of


def test_gse_first_failure_and_mark(spark):
    loans = frame(
        spark,
        "loan",
        [
            {"loan_id": "G1", "property_valuation_method": "R", "income_documentation_status": "Insufficient",
             "borrower_credit_score": 600},
            {"loan_id": "G2", "property_valuation_method": "R", "income_documentation_status": None,
             "borrower_credit_score": 680},
            {"loan_id": "G3", "property_valuation_method": "R", "income_documentation_status": "Verified",
             "borrower_credit_score": 679},
            {"loan_id": "G4", "property_valuation_method": "r", "income_documentation_status": "Insufficient",
             "eligibility_status": "MANUAL_REVIEW"},
            {"loan_id": "G5", "property_valuation_method": "R", "income_documentation_status": "Verified",
             "borrower_credit_score": 700, "eligibility_status": "GSE_REF_ELIG"},
        ],
    )
    docs = frame(spark, "refinance_documents", [{"document_id": 1, "loan_id": "G2", "document_status": "Rejected"}])
    checked = refinance.gse_checks(loans, docs)
    found = {(r.loan_id, r.rule_id) for r in refinance.gse_findings(checked, AS_OF).collect()}
    assert found == {("G1", "G01"), ("G3", "G02"), ("G5", "G03")}
    marks = {r.loan_id: r.eligibility_status for r in refinance.gse_mark_eligible(checked).collect()}
    assert marks == {"G1": None, "G2": "GSE_REF_ELIG", "G3": None, "G4": "MANUAL_REVIEW", "G5": "GSE_REF_ELIG"}


def test_cost_cap_and_pending_costs(spark):
    loans = frame(
        spark,
        "loan",
        [
            {"loan_id": "F1", "foreclosure_status": "Active"},
            {"loan_id": "F2", "foreclosure_status": "Active"},
            {"loan_id": "F3", "foreclosure_status": "Active"},
            {"loan_id": "F4", "foreclosure_status": "active"},
        ],
    )
    costs = frame(
        spark,
        "foreclosure_costs",
        [
            {"cost_id": 1, "loan_id": "F1", "cost_type": "Legal Fees", "cost_amount": D("6000.00"), "cost_status": "Paid"},
            {"cost_id": 2, "loan_id": "F1", "cost_type": "Legal Fees", "cost_amount": D("4000.00"), "cost_status": "Paid"},
            {"cost_id": 3, "loan_id": "F2", "cost_type": "Legal Fees", "cost_amount": D("6000.00"), "cost_status": "Paid"},
            {"cost_id": 4, "loan_id": "F2", "cost_type": "Legal Fees", "cost_amount": D("4000.01"), "cost_status": "Pending"},
            {"cost_id": 5, "loan_id": "F3", "cost_type": None, "cost_amount": D("20000.00"), "cost_status": "Pending"},
            {"cost_id": 6, "loan_id": "F4", "cost_type": "Taxes", "cost_amount": D("50000.00"), "cost_status": "Paid"},
        ],
    )
    totals = foreclosure.foreclosure_cost_totals(loans, costs)
    over = foreclosure.foreclosure_cost_over_cap(totals, AS_OF).collect()
    assert [(r.loan_id, r.field_name, r.observed_value) for r in over] == [("F2", "Legal Fees", Decimal("10000.010"))]
    assert over[0].error_message == 'Total foreclosure cost for type "Legal Fees" exceeds limit'
    missing = {r.loan_id for r in foreclosure.required_pending_cost_missing(loans, costs, AS_OF).collect()}
    assert missing == {"F1", "F3"}


def test_completed_foreclosure_checks(spark):
    loans = frame(
        spark,
        "loan",
        [{"loan_id": "C1", "foreclosure_status": "Foreclosure Completed"},
         {"loan_id": "C2", "foreclosure_status": "Foreclosure Completed"},
         {"loan_id": "C3", "foreclosure_status": "Foreclosure Completed"}],
    )
    costs = frame(
        spark,
        "foreclosure_costs",
        [{"cost_id": 1, "loan_id": "C1", "cost_status": "paid"}, {"cost_id": 2, "loan_id": "C2", "cost_status": None}],
    )
    assert {r.loan_id for r in foreclosure.completed_with_unpaid_costs(loans, costs, AS_OF).collect()} == {"C1"}
    assert {r.loan_id for r in foreclosure.completed_without_costs(loans, costs, AS_OF).collect()} == {"C3"}


def test_eligibility_repeats_per_status_row(spark):
    loans = frame(
        spark,
        "loan",
        [
            {"loan_id": "E1", "loan_type": "Fixed", "origination_date": datetime(2005, 1, 1), "balloon_indicator": "Y",
             "original_upb": D("100000.00")},
            {"loan_id": "E2", "loan_type": "Fixed", "origination_date": datetime(2000, 1, 1)},
            {"loan_id": "E3", "loan_type": "Fixed", "origination_date": datetime(2005, 1, 1),
             "original_upb": D("92150.01")},
        ],
    )
    statuses = frame(
        spark,
        "loan_status",
        [
            {"status_id": 1, "loan_id": "E1", "loan_status": "Active", "delinquency_flag": "N"},
            {"status_id": 2, "loan_id": "E1", "loan_status": "Active", "delinquency_flag": "N"},
            {"status_id": 3, "loan_id": "E2", "loan_status": "Active", "delinquency_flag": "N"},
            {"status_id": 4, "loan_id": "E3", "loan_status": "Active", "delinquency_flag": "N"},
        ],
    )
    props = frame(
        spark,
        "property",
        [{"property_id": "P1", "loan_id": "E1", "property_value": D("200000.00")},
         {"property_id": "P3", "loan_id": "E3", "property_value": D("100000.00")}],
    )
    mods = frame(spark, "loan_modification", [{"modification_id": "M1", "loan_id": "E3", "modification_flag": "N"}])
    cand = eligibility.candidate_rows(loans, mods, statuses, props)
    found = sorted((r.loan_id, r.rule_id) for r in eligibility.eligibility_findings(cand, AS_OF).collect())
    # E3: 92150.01 x 100 / (100000 x 0.95) = 97.0000105... > 97
    assert found == [("E1", "E05"), ("E1", "E05"), ("E3", "E02")]
    s = eligibility.eligibility_summary(loans, mods, statuses, props).collect()[0]
    assert (s.candidate_rows, s.ineligible_rows, s.ineligible_loans) == (3, 3, 2)
    assert s.status_text == "Ineligibility checks completed: 3 ineligible loans found."


def test_risk_scores_and_report(spark):
    loans = frame(
        spark,
        "loan",
        [
            {"loan_id": "R1", "loan_term": 360, "interest_rate": D("6.500"), "borrower_credit_score": 740},
            {"loan_id": "R2", "loan_term": 360, "interest_rate": D("0.500"), "borrower_credit_score": 0},
            {"loan_id": "R3", "loan_term": 360, "interest_rate": D("4.500"), "borrower_credit_score": None},
            {"loan_id": "R4", "loan_term": 30, "interest_rate": D("4.500"), "borrower_credit_score": 700,
             "risk_score": D("1.23")},
        ],
    )
    scores = {r.loan_id: (r.risk_score, r.selected) for r in risk.apply_risk_scores(loans, 360).collect()}
    assert scores == {
        "R1": (Decimal("0.88"), True),
        "R2": (None, True),
        "R3": (None, True),
        "R4": (Decimal("1.23"), False),
    }
    lines = {r.loan_id: r.report_line for r in risk.risk_report(loans, 360).collect()}
    assert lines["R1"] == "Processed Loan ID: R1, Interest Rate: 6.5, Credit Score: 740, Risk Score:   0.88"
    assert lines["R2"] == "Processed Loan ID: R2, Interest Rate: .5, Credit Score: 0, Risk Score: N/A"
    assert lines["R3"] == "Processed Loan ID: R3, Interest Rate: 4.5, Credit Score: , Risk Score: N/A"
    assert risk.select_loans(loans, None).count() == 0
    assert {r.loan_id for r in risk.select_loans(loans, 360, "Fixed").collect()} == set()


def test_all_references_are_checked_in_one_join(spark):
    known, lost = [{"loan_id": "a"}, {"loan_id": "b"}], [{"status_id": 1, "loan_id": "a"}, {"status_id": 2, "loan_id": "x"}, {"status_id": 3, "loan_id": "x"}]
    t = tables(spark, loan=known, loan_staging=known[1:] * 3, loan_status=lost, mapping_file=[{"mapping_id": 1, "original_loan_id": "b", "refinanced_loan_id": "y"}, {"mapping_id": 2}])
    refs = {name: t[name] for name, _ in LOAN_REFERENCES}
    found = audits.audit_foreign_keys(refs, t["loan"], t["loan_staging"])
    wanted = [("loan_status", "loan_id", "2", "x"), ("loan_status", "loan_id", "3", "x"), ("mapping_file", "refinanced_loan_id", "1", "y")]
    assert sorted(map(tuple, found.collect())) == wanted
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
