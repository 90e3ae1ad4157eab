"""Declared layouts of the loan-book tables.

Every table is an explicit ``StructType``.  String columns carry their declared
maximum length in the field metadata under ``"max_length"`` (Spark does not
enforce ``varchar(n)``, so :mod:`loanbook.operators.audits` checks it).  Keys,
required columns and allowed-value lists are kept next to the layouts so the
audit jobs and the conform step read them from one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 3)
PERCENT = T.DecimalType(5, 2)
TS = T.TimestampNTZType()
INT = T.IntegerType()
LONG = T.LongType()


def _s(n: int | None = None) -> tuple[str, T.DataType, int | None]:
    return ("string", T.StringType(), n)


def _field(name: str, spec) -> T.StructField:
    if isinstance(spec, tuple):
        _, dtype, length = spec
        meta = {"max_length": length} if length else {}
        return T.StructField(name, dtype, True, meta)
    return T.StructField(name, spec, True)


def _struct(cols: list[tuple[str, object]]) -> T.StructType:
    return T.StructType([_field(n, s) for n, s in cols])


AUDIT = [("created_by", _s(50)), ("created_date", TS), ("modified_by", _s(50)), ("modified_date", TS)]

STAGED_COLUMNS = [
    ("loan_id", _s(12)),
    ("reference_pool_id", _s(10)),
    ("original_upb", MONEY),
    ("current_upb", MONEY),
    ("origination_date", TS),
    ("first_payment_date", TS),
    ("loan_term", INT),
    ("interest_rate", RATE),
    ("loan_purpose", _s(20)),
    ("property_type", _s(20)),
    ("loan_type", _s(20)),
    ("ltv", PERCENT),
    ("cltv", PERCENT),
    ("debt_to_income", PERCENT),
    ("borrower_credit_score", INT),
    ("co_borrower_credit_score", INT),
    ("first_time_homebuyer", _s(1)),
]

# The book.  foreclosure_status is widened from 20 to 30 characters so that
# 'Foreclosure Completed' (21 characters) can be stored.
LOAN_COLUMNS = [
    ("loan_id", _s(12)),
    ("reference_pool_id", _s(10)),
    ("original_upb", MONEY),
    ("current_upb", MONEY),
    ("origination_date", TS),
    ("first_payment_date", TS),
    ("loan_term", INT),
    ("interest_rate", RATE),
    ("loan_purpose", _s(20)),
    ("property_type", _s(20)),
    ("occupancy_status", _s(20)),
    ("balloon_indicator", _s(1)),
    ("interest_only_indicator", _s(1)),
    ("flood_zone", _s(20)),
    ("flood_insurance", _s(20)),
    ("ltv", PERCENT),
    ("cltv", PERCENT),
    ("debt_to_income", PERCENT),
    ("borrower_credit_score", INT),
    ("income_documentation_status", _s(20)),
    ("employment_verification_status", _s(20)),
    ("prepayment_penalty_indicator", _s(1)),
    ("loan_type", _s(20)),
    ("refinanced_loan_id", _s(12)),
    ("first_time_homebuyer", _s(1)),
    ("co_borrower_credit_score", INT),
    ("property_valuation_method", _s(1)),
    ("compliance_flag", _s(1)),
    ("review_date", TS),
    ("eligibility_status", _s(20)),
    ("foreclosure_status", _s(30)),
    ("foreclosure_start_date", TS),
    ("risk_score", PERCENT),
    *AUDIT,
]

_TABLES: dict[str, list] = {
    "reference_pool": [
        ("reference_pool_id", _s(10)),
        ("pool_name", _s(100)),
        ("acquisition_date", TS),
        ("total_upb", MONEY),
        ("number_of_loans", LONG),
        ("performance_status", _s(20)),
        *AUDIT,
    ],
    "loan": LOAN_COLUMNS,
    "loan_performance": [
        ("performance_id", LONG),
        ("loan_id", _s(12)),
        ("reporting_period", TS),
        ("current_interest_rate", RATE),
        ("current_upb", MONEY),
        ("loan_age", INT),
        ("delinquency_status", _s(2)),
        ("payment_status", _s(20)),
        ("modification_flag", _s(1)),
        ("foreclosure_flag", _s(1)),
        *AUDIT,
    ],
    "mapping_file": [
        ("mapping_id", LONG),
        ("original_loan_id", _s(12)),
        ("refinanced_loan_id", _s(12)),
        ("refinance_date", TS),
        *AUDIT,
    ],
    "data_ingestion_log": [
        ("log_id", LONG),
        ("process_date", TS),
        ("file_name", _s(100)),
        ("status", _s(20)),
        ("error_message", _s(4000)),
        *AUDIT,
    ],
    "loan_staging": STAGED_COLUMNS,
    "loan_deliveries": [("delivery_id", LONG), ("batch_id", LONG), ("delivered_at", TS), *STAGED_COLUMNS],
    "external_loan_source_file": STAGED_COLUMNS,
    "loan_validation_errors": [
        ("loan_id", _s(12)),
        ("error_type", _s(50)),
        ("error_severity", _s(10)),
        ("field_name", _s(50)),
        ("validation_rule", _s(200)),
        ("error_message", _s(4000)),
        ("user_action_required", _s(3)),
        ("error_date", TS),
        ("rule_id", _s()),
        ("observed_value", T.DecimalType(20, 3)),
    ],
    "property": [
        ("property_id", _s(12)),
        ("loan_id", _s(12)),
        ("property_type", _s(20)),
        ("occupancy_status", _s(20)),
        ("property_condition", _s(20)),
        ("flood_zone", _s(20)),
        ("flood_insurance", _s(3)),
        ("property_value", MONEY),
        *AUDIT,
    ],
    "borrower": [
        ("borrower_id", _s(12)),
        ("loan_id", _s(12)),
        ("borrower_credit_score", INT),
        ("co_borrower_credit_score", INT),
        ("debt_to_income", PERCENT),
        ("income_documentation_status", _s(20)),
        ("employment_verification_status", _s(20)),
        ("monthly_income", MONEY),
        ("monthly_debt", MONEY),
        *AUDIT,
    ],
    "loan_modification": [
        ("modification_id", _s(12)),
        ("loan_id", _s(12)),
        ("modification_flag", _s(1)),
        ("modification_date", TS),
        ("modified_interest_rate", RATE),
        ("modified_upb", MONEY),
        ("principal_forgiveness", MONEY),
        *AUDIT,
    ],
    "loan_status": [
        ("status_id", LONG),
        ("loan_id", _s(12)),
        ("loan_status", _s(20)),
        ("delinquency_flag", _s(1)),
        ("foreclosure_flag", _s(1)),
        ("status_date", TS),
        *AUDIT,
    ],
    "valuation_method_lookup": [
        ("valuation_code", _s(1)),
        ("valuation_description", _s(200)),
        ("detailed_description", _s()),
    ],
    "eligibility_status_lookup": [
        ("status_code", _s(20)),
        ("status_description", _s(100)),
    ],
    "appraisal_documents": [
        ("document_id", LONG),
        ("loan_id", _s(12)),
        ("appraisal_date", TS),
        ("appraiser_name", _s(100)),
        ("appraisal_value", MONEY),
        ("document_type", _s(50)),
        ("document_status", _s(20)),
        *AUDIT,
    ],
    "property_data_collection": [
        ("collection_id", LONG),
        ("loan_id", _s(12)),
        ("collection_date", TS),
        ("data_collector_name", _s(100)),
        ("data_collection_type", _s(50)),
        ("avm_validation_flag", _s(1)),
        ("data_status", _s(20)),
        *AUDIT,
    ],
    "waiver_approval": [
        ("waiver_id", LONG),
        ("loan_id", _s(12)),
        ("waiver_type", _s(50)),
        ("approval_date", TS),
        ("approved_by", _s(100)),
        ("waiver_status", _s(20)),
        *AUDIT,
    ],
    "foreclosure_costs": [
        ("cost_id", LONG),
        ("loan_id", _s(12)),
        ("cost_type", _s(50)),
        ("cost_amount", MONEY),
        ("cost_date", TS),
        ("cost_status", _s(20)),
        *AUDIT,
    ],
    "refinance_documents": [
        ("document_id", LONG),
        ("loan_id", _s(12)),
        ("document_type", _s(50)),
        ("document_status", _s(20)),
        *AUDIT,
    ],
    "market_rate": [
        ("rate_type", _s(20)),
        ("rate_term", INT),
        ("current_rate", RATE),
        ("effective_date", TS),
    ],
    "comparable_sales": [
        ("comparable_id", LONG),
        ("property_id", _s(12)),
        ("sale_price", MONEY),
        ("adjustments", MONEY),
        ("sale_date", TS),
        *AUDIT,
    ],
}

SCHEMAS: dict[str, T.StructType] = {name: _struct(cols) for name, cols in _TABLES.items()}

# Declared primary keys (market_rate has the only composite one; the staging
# and source-file tables and the findings table have none).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "loan_deliveries": ("delivery_id",),
    "reference_pool": ("reference_pool_id",),
    "loan": ("loan_id",),
    "loan_performance": ("performance_id",),
    "mapping_file": ("mapping_id",),
    "data_ingestion_log": ("log_id",),
    "property": ("property_id",),
    "borrower": ("borrower_id",),
    "loan_modification": ("modification_id",),
    "loan_status": ("status_id",),
    "valuation_method_lookup": ("valuation_code",),
    "eligibility_status_lookup": ("status_code",),
    "appraisal_documents": ("document_id",),
    "property_data_collection": ("collection_id",),
    "waiver_approval": ("waiver_id",),
    "foreclosure_costs": ("cost_id",),
    "refinance_documents": ("document_id",),
    "market_rate": ("rate_type", "rate_term", "effective_date"),
    "comparable_sales": ("comparable_id",),
}

# Columns declared NOT NULL apart from the keys.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "loan_status": ("loan_id",),
    "appraisal_documents": ("loan_id",),
    "property_data_collection": ("loan_id",),
    "waiver_approval": ("loan_id",),
    "foreclosure_costs": ("loan_id",),
    "refinance_documents": ("loan_id",),
}

# CHECK (... IN (...)) lists; NULL passes a check.
DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "loan_status": {"delinquency_flag": ("Y", "N"), "foreclosure_flag": ("Y", "N")},
    "appraisal_documents": {"document_status": ("Pending", "Approved", "Rejected")},
    "property_data_collection": {
        "avm_validation_flag": ("Y", "N"),
        "data_status": ("Pending", "Complete", "Rejected"),
    },
    "waiver_approval": {"waiver_status": ("Approved", "Rejected", "Pending")},
    "foreclosure_costs": {"cost_status": ("Pending", "Paid", "Disputed")},
    "refinance_documents": {"document_status": ("Pending", "Approved", "Rejected")},
}

# Columns that reference loan.loan_id.
LOAN_REFERENCES: tuple[tuple[str, str], ...] = (
    ("property", "loan_id"),
    ("borrower", "loan_id"),
    ("loan_modification", "loan_id"),
    ("mapping_file", "original_loan_id"),
    ("mapping_file", "refinanced_loan_id"),
    ("foreclosure_costs", "loan_id"),
    ("refinance_documents", "loan_id"),
    ("loan_status", "loan_id"),
)

STAGED_NAMES = [n for n, _ in STAGED_COLUMNS]
LOAN_NAMES = [n for n, _ in LOAN_COLUMNS]


def schema(table: str) -> T.StructType:
    """The declared ``StructType`` of ``table``."""
    try:
        return SCHEMAS[table]
    except KeyError:
        raise KeyError(f"unknown table {table!r}; known: {sorted(SCHEMAS)}") from None


def max_length(field: T.StructField) -> int | None:
    """Declared maximum length of a string column, or None."""
    return field.metadata.get("max_length") if field.metadata else None
