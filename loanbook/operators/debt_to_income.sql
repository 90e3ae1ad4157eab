-- Computed DTI per borrower row in hundredths, rounded half away from zero;
-- NULL with overflow = true when it does not fit decimal(5,2).
WITH c AS (
    SELECT borrower_id, loan_id,
           CAST(monthly_debt * 100 AS HUGEINT) AS debt_c,
           CAST(monthly_income * 100 AS HUGEINT) AS income_c
    FROM borrower
), h AS (
    SELECT borrower_id, loan_id,
           CASE WHEN income_c > 0 AND debt_c IS NOT NULL
                THEN SIGN(debt_c) * ((2 * ABS(debt_c) * 10000 + income_c) // (2 * income_c)) END AS dti_h
    FROM c
)
SELECT borrower_id, loan_id,
       CASE WHEN ABS(dti_h) <= 99999 THEN CAST(CAST(dti_h AS DECIMAL(38, 0)) / 100 AS DECIMAL(5, 2)) END AS dti,
       COALESCE(ABS(dti_h) > 99999, FALSE) AS overflow
FROM h
