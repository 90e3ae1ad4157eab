-- Ineligibility findings over the candidate combinations; every matching rule.
WITH cand AS (
    SELECT b.loan_id, b.loan_type, b.balloon_indicator, b.interest_only_indicator, b.loan_purpose,
           b.prepayment_penalty_indicator,
           CAST(b.original_upb * 100 AS HUGEINT) AS upb_c,
           CAST(p.property_value * 100 AS HUGEINT) AS value_c,
           p.property_value
    FROM loan b
    JOIN loan_status s ON s.loan_id = b.loan_id AND s.loan_status = 'Active' AND s.delinquency_flag = 'N'
    LEFT JOIN loan_modification m ON m.loan_id = b.loan_id
    LEFT JOIN property p ON p.loan_id = b.loan_id
    WHERE b.loan_type IN ('Fixed') AND b.origination_date > TIMESTAMP '2000-01-01 00:00:00'
      AND (m.modification_flag IS NULL OR m.modification_flag = 'N')
), c AS (
    SELECT *,
           COALESCE((value_c > 0 AND upb_c * 10000 > 9215 * value_c)
                    OR (value_c < 0 AND upb_c * 10000 < 9215 * value_c), FALSE) AS e02,
           CASE WHEN value_c <> 0 AND upb_c IS NOT NULL THEN
               SIGN(upb_c * value_c) * ((2 * ABS(upb_c) * 10000000 + 95 * ABS(value_c)) // (2 * 95 * ABS(value_c)))
           END AS ltv_k,
           CASE WHEN value_c <> 0 AND upb_c IS NOT NULL THEN
               SIGN(upb_c * value_c) * ((2 * ABS(upb_c) * 1000000 + 95 * ABS(value_c)) // (2 * 95 * ABS(value_c)))
           END AS ltv_h
    FROM cand
), f AS (
    SELECT loan_id, 'Critical' AS error_severity, 'LTV' AS field_name, 'LTV must be <= 97%' AS validation_rule,
           'Loan has an LTV of ' || CASE WHEN ltv_h >= 10000 THEN ' ##.##' ELSE printf('%6.2f', ltv_h / 100.0) END
               || '%, which exceeds the maximum allowed.' AS error_message,
           'E02' AS rule_id, CAST(ltv_k AS DECIMAL(38, 0)) / 1000 AS observed_value
    FROM c WHERE e02
    UNION ALL
    SELECT loan_id, 'Critical', 'Appraised Value', 'Appraised Value is required to calculate LTV',
           'Appraised Value is missing or invalid.', 'E03', NULL
    FROM c WHERE property_value IS NULL
    UNION ALL
    SELECT loan_id, 'Major', 'Loan_Type', 'Loan_Type must be Fixed-Rate', 'Loan is an ARM', 'E04', NULL
    FROM c WHERE loan_type = 'ARM'
    UNION ALL
    SELECT loan_id, 'Major', 'Balloon_Indicator', 'Loan must not be a Balloon Mortgage', 'Loan is a Balloon Mortgage',
           'E05', NULL
    FROM c WHERE balloon_indicator = 'Y'
    UNION ALL
    SELECT loan_id, 'Major', 'Interest_Only_Indicator', 'Loan must not be Interest-Only',
           'Loan is an Interest-Only Loan', 'E06', NULL
    FROM c WHERE interest_only_indicator = 'Y'
    UNION ALL
    SELECT loan_id, 'Major', 'Loan_Purpose', 'Loan must not be government-insured', 'Loan is government-insured',
           'E07', NULL
    FROM c WHERE loan_purpose = 'Government-Insured'
    UNION ALL
    SELECT loan_id, 'Minor', 'Prepayment_Penalty_Indicator', 'Loan must not have a prepayment penalty',
           'Loan has a prepayment penalty', 'E08', NULL
    FROM c WHERE prepayment_penalty_indicator = 'Y'
)
SELECT loan_id, 'Loan Ineligibility' AS error_type, error_severity, field_name, validation_rule, error_message,
       'Y' AS user_action_required, TIMESTAMP '2025-01-01 00:00:00' AS error_date, rule_id,
       CAST(observed_value AS DECIMAL(20, 3)) AS observed_value
FROM f
