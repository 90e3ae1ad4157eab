-- Fresh risk scores on the term-360 loans; other loans keep their stored score.
WITH h AS (
    SELECT loan_id, risk_score AS stored, COALESCE(loan_term = 360, FALSE) AS selected,
           CASE WHEN borrower_credit_score > 0 AND interest_rate IS NOT NULL THEN
               SIGN(CAST(interest_rate * 1000 AS HUGEINT))
               * ((2 * ABS(CAST(interest_rate * 1000 AS HUGEINT)) * 10 + borrower_credit_score)
                  // (2 * borrower_credit_score))
           END AS risk_h
    FROM loan
)
SELECT loan_id,
       CASE WHEN selected THEN
           CASE WHEN ABS(risk_h) <= 99999 THEN CAST(CAST(risk_h AS DECIMAL(38, 0)) / 100 AS DECIMAL(5, 2)) END
       ELSE stored END AS risk_score,
       selected
FROM h
