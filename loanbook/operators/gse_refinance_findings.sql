-- Targeted-refinance findings: first failure per loan valued with method R.
WITH docs AS (
    SELECT DISTINCT loan_id FROM refinance_documents WHERE loan_id IS NOT NULL
), c AS (
    SELECT l.loan_id, l.borrower_credit_score,
           COALESCE(l.income_documentation_status IS NOT NULL AND l.income_documentation_status <> 'Verified', FALSE) AS g01,
           COALESCE(l.borrower_credit_score < 680, FALSE) AS low,
           d.loan_id IS NULL AS no_docs
    FROM loan l LEFT JOIN docs d ON l.loan_id = d.loan_id
    WHERE l.property_valuation_method = 'R'
), f AS (
    SELECT loan_id, 'Critical' AS error_severity, 'Income_Documentation_Status' AS field_name,
           'Income must be verified for GSE Targeted Refinance eligibility' AS validation_rule,
           'Loan income documentation is not verified' AS error_message, 'G01' AS rule_id,
           CAST(NULL AS DECIMAL(20, 3)) AS observed_value
    FROM c WHERE g01
    UNION ALL
    SELECT loan_id, 'Critical', 'Borrower_Credit_Score', 'Credit score must be greater than 680',
           'Borrower credit score below required threshold for GSE eligibility', 'G02', borrower_credit_score
    FROM c WHERE NOT g01 AND low
    UNION ALL
    SELECT loan_id, 'Major', 'Refinance_Documents', 'Required refinance-related documents must be present',
           'Missing refinance documents for GSE eligibility', 'G03', NULL
    FROM c WHERE NOT g01 AND NOT low AND no_docs
)
SELECT loan_id, 'GSE Refinance Compliance' AS error_type, error_severity, field_name, validation_rule,
       error_message, 'Y' AS user_action_required, TIMESTAMP '2025-01-01 00:00:00' AS error_date, rule_id,
       CAST(observed_value AS DECIMAL(20, 3)) AS observed_value
FROM f
