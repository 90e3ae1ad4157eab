-- Loans still to be repaid that lack a term needed for their cash flow.
WITH current AS (
    SELECT l.loan_id, l.reference_pool_id, l.first_payment_date, l.loan_term,
           COALESCE((SELECT m.modified_interest_rate FROM loan_modification m
                     WHERE m.loan_id = l.loan_id AND m.modification_flag = 'Y'
                     ORDER BY m.modification_date DESC NULLS LAST, m.modification_id DESC LIMIT 1), l.interest_rate) AS rate,
           COALESCE((SELECT m.modified_upb FROM loan_modification m
                     WHERE m.loan_id = l.loan_id AND m.modification_flag = 'Y'
                     ORDER BY m.modification_date DESC NULLS LAST, m.modification_id DESC LIMIT 1), l.current_upb) AS upb,
           (SELECT s.loan_status FROM loan_status s WHERE s.loan_id = l.loan_id
            ORDER BY s.status_date DESC NULLS LAST, s.status_id DESC LIMIT 1) AS status
    FROM loan l
), lacking AS (
    SELECT loan_id, reference_pool_id, list_filter([
        CASE WHEN rate IS NULL THEN 'current_rate' END,
        CASE WHEN first_payment_date IS NULL THEN 'first_payment_date' END,
        CASE WHEN COALESCE(upb, 0) <= 0 THEN 'current_upb' END,
        CASE WHEN COALESCE(loan_term, 0) <= 0 THEN 'loan_term' END
    ], lambda c: c IS NOT NULL) AS missing
    FROM current WHERE status IS NULL OR status NOT IN ('Paid Off', 'Foreclosed')
)
SELECT * FROM lacking WHERE len(missing) > 0
