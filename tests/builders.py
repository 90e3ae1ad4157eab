"""Small hand-built loan-book tables for boundary tests.

All loans, borrowers and figures here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loanbook.schemas import schema
from loanbook.sources.tables import LoanTables

D = Decimal


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A frame of the declared layout; missing columns are NULL."""
    s = schema(table)
    data = [tuple(r.get(f.name) for f in s.fields) for r in rows]
    return spark.createDataFrame(data, s)


def tables(spark: SparkSession, **rows_by_table: list[dict]) -> LoanTables:
    names = [
        "loan_staging",
        "loan",
        "property",
        "borrower",
        "comparable_sales",
        "market_rate",
        "mapping_file",
        "foreclosure_costs",
        "refinance_documents",
        "loan_status",
        "loan_modification",
        "valuation_method_lookup",
    ]
    frames = {n: frame(spark, n, rows_by_table.get(n, [])) for n in names}
    return LoanTables(spark, None, frames)


def base_staged(loan_id: str, **changes) -> dict:
    """The base staged loan: Fixed, 30 years at 6.500, UPB 228,000, CLTV 85,
    staged DTI 30, score 740, a purchase by a repeat buyer."""
    row = {
        "loan_id": loan_id,
        "reference_pool_id": "POOL1",
        "original_upb": D("228000.00"),
        "current_upb": D("228000.00"),
        "origination_date": datetime(2021, 3, 1),
        "first_payment_date": datetime(2021, 4, 15),
        "loan_term": 30,
        "interest_rate": D("6.500"),
        "loan_purpose": "Purchase",
        "property_type": "Single-family",
        "loan_type": "Fixed",
        "ltv": D("80.00"),
        "cltv": D("85.00"),
        "debt_to_income": D("30.00"),
        "borrower_credit_score": 740,
        "co_borrower_credit_score": None,
        "first_time_homebuyer": "N",
    }
    row.update(changes)
    return row


BASE_COMPARABLES = [(D("300000.00"), D("0.00")), (D("310000.00"), D("-10000.00")), (D("290000.00"), D("10000.00"))]


def market_rates() -> list[dict]:
    return [
        {"rate_type": t, "rate_term": 30, "current_rate": D("6.000"), "effective_date": datetime(2020, 1, 1)}
        for t in ("Fixed", "ARM", "Foreclosure")
    ]
