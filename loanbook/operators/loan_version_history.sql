-- Versions of each delivered loan: rows that differ from the loan's row before them.
WITH compared AS (
    SELECT *, ROW_NUMBER() OVER history AS nth, list_filter([
        CASE WHEN reference_pool_id IS DISTINCT FROM LAG(reference_pool_id) OVER history THEN 'reference_pool_id' END,
        CASE WHEN original_upb IS DISTINCT FROM LAG(original_upb) OVER history THEN 'original_upb' END,
        CASE WHEN current_upb IS DISTINCT FROM LAG(current_upb) OVER history THEN 'current_upb' END,
        CASE WHEN origination_date IS DISTINCT FROM LAG(origination_date) OVER history THEN 'origination_date' END,
        CASE WHEN first_payment_date IS DISTINCT FROM LAG(first_payment_date) OVER history THEN 'first_payment_date' END,
        CASE WHEN loan_term IS DISTINCT FROM LAG(loan_term) OVER history THEN 'loan_term' END,
        CASE WHEN interest_rate IS DISTINCT FROM LAG(interest_rate) OVER history THEN 'interest_rate' END,
        CASE WHEN loan_purpose IS DISTINCT FROM LAG(loan_purpose) OVER history THEN 'loan_purpose' END,
        CASE WHEN property_type IS DISTINCT FROM LAG(property_type) OVER history THEN 'property_type' END,
        CASE WHEN loan_type IS DISTINCT FROM LAG(loan_type) OVER history THEN 'loan_type' END,
        CASE WHEN ltv IS DISTINCT FROM LAG(ltv) OVER history THEN 'ltv' END,
        CASE WHEN cltv IS DISTINCT FROM LAG(cltv) OVER history THEN 'cltv' END,
        CASE WHEN debt_to_income IS DISTINCT FROM LAG(debt_to_income) OVER history THEN 'debt_to_income' END,
        CASE WHEN borrower_credit_score IS DISTINCT FROM LAG(borrower_credit_score) OVER history THEN 'borrower_credit_score' END,
        CASE WHEN co_borrower_credit_score IS DISTINCT FROM LAG(co_borrower_credit_score) OVER history THEN 'co_borrower_credit_score' END,
        CASE WHEN first_time_homebuyer IS DISTINCT FROM LAG(first_time_homebuyer) OVER history THEN 'first_time_homebuyer' END
    ], lambda c: c IS NOT NULL) AS differing
    FROM loan_deliveries WHERE loan_id IS NOT NULL
    WINDOW history AS (PARTITION BY loan_id ORDER BY batch_id, delivery_id)
), versions AS (
    SELECT * FROM compared WHERE nth = 1 OR len(differing) > 0
)
SELECT loan_id, CAST(ROW_NUMBER() OVER history AS INTEGER) AS version, batch_id, delivery_id, delivered_at,
       LEAD(delivered_at) OVER history AS replaced_at, CASE WHEN nth = 1 THEN [] ELSE differing END AS changed_columns,
       reference_pool_id, original_upb, current_upb, origination_date, first_payment_date, loan_term, interest_rate, loan_purpose, property_type, loan_type, ltv, cltv, debt_to_income, borrower_credit_score, co_borrower_credit_score, first_time_homebuyer
FROM versions
WINDOW history AS (PARTITION BY loan_id ORDER BY batch_id, delivery_id)
