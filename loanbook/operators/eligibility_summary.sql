-- Candidate rows, ineligible candidate rows and distinct ineligible loans.
WITH cand AS (
    SELECT b.loan_id,
           COALESCE(b.loan_type = 'ARM' OR b.balloon_indicator = 'Y' OR b.interest_only_indicator = 'Y'
                    OR b.loan_purpose = 'Government-Insured' OR b.prepayment_penalty_indicator = 'Y', FALSE)
           OR p.property_value IS NULL
           OR COALESCE((p.property_value > 0 AND b.original_upb * 10000 > 9215 * p.property_value)
                       OR (p.property_value < 0 AND b.original_upb * 10000 < 9215 * p.property_value), FALSE) AS bad
    FROM loan b
    JOIN loan_status s ON s.loan_id = b.loan_id AND s.loan_status = 'Active' AND s.delinquency_flag = 'N'
    LEFT JOIN loan_modification m ON m.loan_id = b.loan_id
    LEFT JOIN property p ON p.loan_id = b.loan_id
    WHERE b.loan_type IN ('Fixed') AND b.origination_date > TIMESTAMP '2000-01-01 00:00:00'
      AND (m.modification_flag IS NULL OR m.modification_flag = 'N')
)
SELECT COUNT(*) AS candidate_rows,
       COUNT(*) FILTER (WHERE bad) AS ineligible_rows,
       COUNT(DISTINCT loan_id) FILTER (WHERE bad) AS ineligible_loans,
       'Ineligibility checks completed: ' || COUNT(*) FILTER (WHERE bad) || ' ineligible loans found.' AS status_text
FROM cand
