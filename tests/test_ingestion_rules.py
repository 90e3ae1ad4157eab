"""Boundary cases of the ingestion rules, gates and faults on hand-built rows.

Every case is a variant of one base loan whose collateral gives an appraised
value of 300,000, an adjusted value of 285,000 and an LTV of exactly 80.  All
cases run in one batch; each has its own loan id, property and borrower.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from builders import BASE_COMPARABLES, D, base_staged, market_rates, tables
from loanbook.plans.ingest import IngestionBatch

# loan id -> (staged changes, borrower (income, debt) or None, comparables or
#             None for no property, expected rules; "accepted" or a fault kind)
CASES = {
    "L0": ({}, (D("10000"), D("3000")), BASE_COMPARABLES, "accepted"),
    "L1": ({"loan_term": 360}, (D("10000"), D("3000")), None, {"I01"}),
    "L2": ({}, (D("10000"), D("3000")), BASE_COMPARABLES[:2] + [(D("290000"), None)], {"I02"}),
    "L3": ({"original_upb": D("276450.00"), "cltv": D("97.00")}, (D("10000"), D("3000")), BASE_COMPARABLES, "accepted"),
    "L4": ({"original_upb": D("276450.01"), "loan_term": 360}, (D("10000"), D("3000")), BASE_COMPARABLES, {"I03"}),
    "L5": ({"loan_term": 360}, None, BASE_COMPARABLES, {"I04", "I15"}),
    "L6": ({"loan_term": 360}, (D("10000"), D("3000")), BASE_COMPARABLES, {"I11", "I15"}),
    "L7": ({"interest_rate": D("11.000")}, (D("0"), D("3000")), BASE_COMPARABLES, {"I05"}),
    "L8": ({"debt_to_income": D("31.00")}, (D("10000"), D("3000")), BASE_COMPARABLES, "accepted"),
    "L9": ({"debt_to_income": D("31.01")}, (D("10000"), D("3000")), BASE_COMPARABLES, {"I06"}),
    "L10": ({"debt_to_income": D("45.00"), "borrower_credit_score": 720}, (D("10000"), D("4500")), BASE_COMPARABLES,
            "accepted"),
    "L11": ({"debt_to_income": D("45.00"), "borrower_credit_score": 719}, (D("10000"), D("4500")), BASE_COMPARABLES,
            {"I08"}),
    "L12": ({"debt_to_income": D("31.00"), "borrower_credit_score": None}, (D("10000"), D("3100")),
            BASE_COMPARABLES, {"I10"}),
    "L13": ({"original_upb": None, "interest_rate": None, "origination_date": None, "first_payment_date": None},
            (D("10000"), None), BASE_COMPARABLES, "accepted"),
    "L14": ({"interest_rate": D("9.000")}, (D("10000"), D("3000")), BASE_COMPARABLES, "accepted"),
    "L15": ({"interest_rate": D("9.001")}, (D("10000"), D("3000")), BASE_COMPARABLES, {"I12"}),
    "L16": ({"interest_rate": D("10.500")}, (D("10000"), D("3000")), BASE_COMPARABLES, {"I12", "I13"}),
    "L17": ({"loan_type": "ARM", "interest_rate": D("8.500")}, (D("10000"), D("3000")), BASE_COMPARABLES, {"I14"}),
    "L18": ({"cltv": D("79.99")}, (D("10000"), D("3000")), BASE_COMPARABLES, {"I19"}),
    "L19": ({"loan_purpose": "Refinance", "first_time_homebuyer": "Y"}, (D("10000"), D("3000")), BASE_COMPARABLES,
            {"I20", "I21"}),
    "L20": ({}, (D("10000"), D("3000")), "two properties", "multiple_property"),
    "L21": ({}, (D("10000"), D("3000")), [(D("100"), D("-100"))], "zero_value"),
    "L22": ({"loan_type": "Foreclosure"}, (D("10000"), D("3000")), BASE_COMPARABLES, "accepted"),
    "L23": ({"debt_to_income": D("30.00")}, (D("1"), D("3000")), BASE_COMPARABLES, "overflow"),
    "L24": ({}, "two borrowers", BASE_COMPARABLES, "multiple_borrower"),
}


def _build(spark):
    staged, props, comps, borrowers = [], [], [], []
    cid = 0
    for loan_id, (changes, borrower, comparables, _) in CASES.items():
        staged.append(base_staged(loan_id, **changes))
        if comparables == "two properties":
            props += [{"property_id": f"P{loan_id}a", "loan_id": loan_id}, {"property_id": f"P{loan_id}b", "loan_id": loan_id}]
        elif comparables is not None:
            props.append({"property_id": f"P{loan_id}", "loan_id": loan_id})
            for price, adj in comparables:
                cid += 1
                comps.append({"comparable_id": cid, "property_id": f"P{loan_id}", "sale_price": price, "adjustments": adj})
        if borrower == "two borrowers":
            borrowers += [
                {"borrower_id": f"B{loan_id}{i}", "loan_id": loan_id, "monthly_income": D("10000"), "monthly_debt": D("3000")}
                for i in range(2)
            ]
        elif borrower is not None:
            income, debt = borrower
            borrowers.append({"borrower_id": f"B{loan_id}", "loan_id": loan_id, "monthly_income": income, "monthly_debt": debt})
    return tables(
        spark,
        loan_staging=staged,
        property=props,
        comparable_sales=comps,
        borrower=borrowers,
        market_rate=market_rates(),
    )


@pytest.fixture(scope="module")
def batch(spark):
    return IngestionBatch(_build(spark))


@pytest.fixture(scope="module")
def fired(batch):
    out = defaultdict(set)
    for r in batch.findings().collect():
        out[r.loan_id].add(r.rule_id)
    return out


@pytest.mark.parametrize("loan_id", sorted(CASES))
def test_case(batch, fired, loan_id):
    expected = CASES[loan_id][3]
    if isinstance(expected, set):
        assert fired[loan_id] == expected
    elif expected == "accepted":
        assert fired[loan_id] == set()
        ids = {r.loan_id for r in batch.accepted().select("loan_id").collect()}
        assert loan_id in ids
    else:
        assert fired[loan_id] == set(), "a faulted row yields no findings"
        faults = {(r.loan_id, r.fault) for r in batch.faults().collect()}
        assert (loan_id, expected) in faults


def test_stored_values(batch):
    rows = {r.loan_id: r for r in batch.accepted().collect()}
    assert rows["L0"].ltv == Decimal("80.00")
    assert rows["L3"].ltv == Decimal("97.00")
    assert rows["L8"].debt_to_income == Decimal("31.00")
    assert rows["L0"].created_by == "etl"
    assert rows["L22"].foreclosure_status == "Active"
    assert rows["L0"].foreclosure_status is None
    assert rows["L0"].property_valuation_method is None


def test_ltv_message_and_observed_value(batch):
    row = batch.findings().filter("loan_id = 'L4'").collect()[0]
    assert row.error_message == "Loan has LTV of  97.00%, which exceeds the maximum allowed."
    assert row.observed_value == Decimal("97.000")
    assert row.user_action_required == "Y"


def test_seeded_cost(batch):
    costs = batch.seeded_costs().collect()
    assert [(c.loan_id, c.cost_type, c.cost_amount, c.cost_status, c.cost_id) for c in costs] == [
        ("L22", "Initial Foreclosure Cost", Decimal("5000.00"), "Pending", 1)
    ]


def test_summary_counts_every_row_once(batch):
    s = batch.summary().collect()[0]
    n_faulted = sum(1 for c in CASES.values() if isinstance(c[3], str) and c[3] != "accepted")
    n_valid = sum(1 for c in CASES.values() if c[3] == "accepted")
    assert s.faulted_rows == n_faulted
    assert s.valid_loans == n_valid
    assert s.valid_loans + s.invalid_loans + s.faulted_rows == len(CASES)
    assert s.status_text == (
        f"Data ingestion completed: {n_valid} valid loans processed, {s.invalid_loans} invalid loans found."
    )


def test_repeated_rows_repeat_findings_and_become_duplicates(spark):
    t = _build(spark)
    staged = t["loan_staging"]
    doubled = staged.unionByName(staged.filter("loan_id IN ('L1', 'L0')"))
    b = IngestionBatch(t, staged=doubled)
    assert b.findings().filter("loan_id = 'L1'").count() == 2
    faults = [(r.loan_id, r.fault) for r in b.faults().collect()]
    assert faults.count(("L0", "duplicate_id")) == 2
    assert "L0" not in {r.loan_id for r in b.accepted().collect()}


def test_existing_id_is_a_fault(spark):
    t = _build(spark)
    from builders import frame

    book = frame(spark, "loan", [{"loan_id": "L0"}])
    b = IngestionBatch(t, book=book)
    assert ("L0", "existing_id") in {(r.loan_id, r.fault) for r in b.faults().collect()}
