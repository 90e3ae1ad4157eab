-- One row per staged loan id held by more than one staged row.
WITH d AS (
    SELECT DISTINCT * FROM loan_staging WHERE loan_id IS NOT NULL
),
n AS (
    SELECT loan_id, CAST(COUNT(*) AS BIGINT) AS staged_rows
    FROM loan_staging
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
    HAVING COUNT(*) > 1
),
g AS (
    SELECT loan_id, CAST(COUNT(*) AS BIGINT) AS distinct_rows, list_filter([
        CASE WHEN MIN(reference_pool_id) <> MAX(reference_pool_id) OR (COUNT(reference_pool_id) > 0 AND COUNT(reference_pool_id) < COUNT(*)) THEN 'reference_pool_id' END,
        CASE WHEN MIN(original_upb) <> MAX(original_upb) OR (COUNT(original_upb) > 0 AND COUNT(original_upb) < COUNT(*)) THEN 'original_upb' END,
        CASE WHEN MIN(current_upb) <> MAX(current_upb) OR (COUNT(current_upb) > 0 AND COUNT(current_upb) < COUNT(*)) THEN 'current_upb' END,
        CASE WHEN MIN(origination_date) <> MAX(origination_date) OR (COUNT(origination_date) > 0 AND COUNT(origination_date) < COUNT(*)) THEN 'origination_date' END,
        CASE WHEN MIN(first_payment_date) <> MAX(first_payment_date) OR (COUNT(first_payment_date) > 0 AND COUNT(first_payment_date) < COUNT(*)) THEN 'first_payment_date' END,
        CASE WHEN MIN(loan_term) <> MAX(loan_term) OR (COUNT(loan_term) > 0 AND COUNT(loan_term) < COUNT(*)) THEN 'loan_term' END,
        CASE WHEN MIN(interest_rate) <> MAX(interest_rate) OR (COUNT(interest_rate) > 0 AND COUNT(interest_rate) < COUNT(*)) THEN 'interest_rate' END,
        CASE WHEN MIN(loan_purpose) <> MAX(loan_purpose) OR (COUNT(loan_purpose) > 0 AND COUNT(loan_purpose) < COUNT(*)) THEN 'loan_purpose' END,
        CASE WHEN MIN(property_type) <> MAX(property_type) OR (COUNT(property_type) > 0 AND COUNT(property_type) < COUNT(*)) THEN 'property_type' END,
        CASE WHEN MIN(loan_type) <> MAX(loan_type) OR (COUNT(loan_type) > 0 AND COUNT(loan_type) < COUNT(*)) THEN 'loan_type' END,
        CASE WHEN MIN(ltv) <> MAX(ltv) OR (COUNT(ltv) > 0 AND COUNT(ltv) < COUNT(*)) THEN 'ltv' END,
        CASE WHEN MIN(cltv) <> MAX(cltv) OR (COUNT(cltv) > 0 AND COUNT(cltv) < COUNT(*)) THEN 'cltv' END,
        CASE WHEN MIN(debt_to_income) <> MAX(debt_to_income) OR (COUNT(debt_to_income) > 0 AND COUNT(debt_to_income) < COUNT(*)) THEN 'debt_to_income' END,
        CASE WHEN MIN(borrower_credit_score) <> MAX(borrower_credit_score) OR (COUNT(borrower_credit_score) > 0 AND COUNT(borrower_credit_score) < COUNT(*)) THEN 'borrower_credit_score' END,
        CASE WHEN MIN(co_borrower_credit_score) <> MAX(co_borrower_credit_score) OR (COUNT(co_borrower_credit_score) > 0 AND COUNT(co_borrower_credit_score) < COUNT(*)) THEN 'co_borrower_credit_score' END,
        CASE WHEN MIN(first_time_homebuyer) <> MAX(first_time_homebuyer) OR (COUNT(first_time_homebuyer) > 0 AND COUNT(first_time_homebuyer) < COUNT(*)) THEN 'first_time_homebuyer' END
    ], lambda x: x IS NOT NULL) AS differing_columns
    FROM d
    GROUP BY loan_id
)
SELECT n.loan_id, n.staged_rows, g.distinct_rows, g.differing_columns,
       EXISTS (SELECT 1 FROM loan l WHERE l.loan_id = n.loan_id) AS already_booked
FROM n
JOIN g ON g.loan_id = n.loan_id
