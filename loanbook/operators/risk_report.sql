-- Report line per term-360 loan: trimmed rate, score and masked risk score.
WITH h AS (
    SELECT loan_id, interest_rate, borrower_credit_score,
           CASE WHEN borrower_credit_score > 0 AND interest_rate IS NOT NULL THEN
               SIGN(CAST(interest_rate * 1000 AS HUGEINT))
               * ((2 * ABS(CAST(interest_rate * 1000 AS HUGEINT)) * 10 + borrower_credit_score)
                  // (2 * borrower_credit_score))
           END AS risk_h
    FROM loan WHERE loan_term = 360
), r AS (
    SELECT *, CASE WHEN ABS(risk_h) <= 99999 THEN risk_h END AS ok_h,
           regexp_replace(regexp_replace(regexp_replace(CAST(interest_rate AS VARCHAR), '0+$', ''), '\.$', ''),
                          '^(-?)0\.', '\1.') AS rate_text
    FROM h
)
SELECT loan_id, interest_rate, borrower_credit_score,
       CAST(CAST(ok_h AS DECIMAL(38, 0)) / 100 AS DECIMAL(5, 2)) AS risk_score,
       'Processed Loan ID: ' || COALESCE(loan_id, '') || ', Interest Rate: ' || COALESCE(rate_text, '')
           || ', Credit Score: ' || COALESCE(CAST(borrower_credit_score AS VARCHAR), '') || ', Risk Score: '
           || CASE WHEN ok_h IS NULL THEN 'N/A' WHEN ok_h >= 10000 THEN ' ##.##'
                   ELSE printf('%6.2f', ok_h / 100.0) END AS report_line
FROM r
