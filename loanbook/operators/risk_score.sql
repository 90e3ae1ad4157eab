-- Risk score = rate x 100 / credit score in hundredths, half away from zero;
-- NULL with overflow when it does not fit decimal(5,2).
WITH h AS (
    SELECT loan_id,
           CASE WHEN borrower_credit_score > 0 AND interest_rate IS NOT NULL THEN
               SIGN(CAST(interest_rate * 1000 AS HUGEINT))
               * ((2 * ABS(CAST(interest_rate * 1000 AS HUGEINT)) * 10 + borrower_credit_score)
                  // (2 * borrower_credit_score))
           END AS risk_h
    FROM loan
)
SELECT loan_id,
       CASE WHEN ABS(risk_h) <= 99999 THEN CAST(CAST(risk_h AS DECIMAL(38, 0)) / 100 AS DECIMAL(5, 2)) END AS risk_score,
       COALESCE(ABS(risk_h) > 99999, FALSE) AS overflow
FROM h
