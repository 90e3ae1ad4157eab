-- Ingestion findings of the staged batch (rules I01-I21 behind their gates),
-- computed with integer cents so every threshold and rounding is exact.
-- Run context: as_of 2025-01-01 00:00:00.
WITH comp AS (
    SELECT property_id,
           SUM(CAST((sale_price + adjustments) * 100 AS HUGEINT)) AS s_c,
           COUNT(*) AS n,
           COUNT(sale_price + adjustments) = COUNT(*) AS complete
    FROM comparable_sales
    GROUP BY property_id
),
props AS (
    SELECT p.loan_id,
           COUNT(*) AS prop_rows,
           SUM(c.s_c) AS s_c,
           SUM(c.n) AS n,
           MIN(CASE WHEN c.complete THEN 1 ELSE 0 END) AS complete
    FROM property p
    LEFT JOIN comp c ON p.property_id = c.property_id
    WHERE p.loan_id IS NOT NULL
    GROUP BY p.loan_id
),
bor AS (
    SELECT loan_id,
           COUNT(*) AS b_rows,
           CASE WHEN COUNT(*) = 1 THEN MAX(CAST(monthly_income * 100 AS HUGEINT)) END AS income_c,
           CASE WHEN COUNT(*) = 1 THEN MAX(CAST(monthly_debt * 100 AS HUGEINT)) END AS debt_c
    FROM borrower
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
),
latest AS (
    SELECT rate_type, rate_term, MAX(effective_date) AS market_date
    FROM market_rate
    WHERE effective_date IS NOT NULL
    GROUP BY rate_type, rate_term
),
rate AS (
    SELECT DISTINCT l.rate_type, l.rate_term, r.current_rate AS market_rate, l.market_date
    FROM latest l
    JOIN market_rate r
      ON r.rate_type = l.rate_type AND r.rate_term = l.rate_term AND r.effective_date = l.market_date
),
mapped AS (
    SELECT DISTINCT original_loan_id FROM mapping_file WHERE original_loan_id IS NOT NULL
),
e0 AS (
    SELECT s.loan_id, s.original_upb, s.loan_term, s.interest_rate, s.loan_purpose, s.loan_type,
           s.cltv, s.debt_to_income, s.borrower_credit_score AS score,
           s.co_borrower_credit_score AS co_score, s.first_payment_date, s.origination_date,
           s.first_time_homebuyer,
           CAST(s.original_upb * 100 AS HUGEINT) AS upb_c,
           CAST(s.cltv * 100 AS HUGEINT) AS cltv_h,
           CAST(s.debt_to_income * 100 AS HUGEINT) AS sdti_h,
           COALESCE(p.prop_rows, 0) AS prop_rows,
           p.s_c, CAST(p.n AS HUGEINT) AS n,
           COALESCE(p.prop_rows, 0) = 1 AND COALESCE(p.complete, 0) = 1 AS av_known,
           COALESCE(b.b_rows, 0) AS b_rows, b.income_c, b.debt_c,
           r.market_rate, r.market_date,
           m.original_loan_id IS NOT NULL AS has_mapping
    FROM loan_staging s
    LEFT JOIN props p ON s.loan_id = p.loan_id
    LEFT JOIN bor b ON s.loan_id = b.loan_id
    LEFT JOIN rate r ON s.loan_type = r.rate_type AND s.loan_term = r.rate_term
    LEFT JOIN mapped m ON s.loan_id = m.original_loan_id
),
e1 AS (
    SELECT *,
           av_known AND s_c = 0 AS zero_value,
           95 * s_c AS d,
           upb_c * n * 1000000 AS a_h
    FROM e0
),
e2 AS (
    SELECT *,
           prop_rows = 0 AS i01,
           prop_rows = 1 AND NOT av_known AS i02,
           av_known AND NOT zero_value
               AND COALESCE((d > 0 AND a_h > 9700 * d) OR (d < 0 AND a_h < 9700 * d), FALSE) AS i03
    FROM e1
),
e3 AS (
    SELECT *, prop_rows = 1 AND NOT i02 AND NOT i03 AND NOT zero_value AS collateral_ok FROM e2
),
e4 AS (
    SELECT *,
           collateral_ok AND b_rows = 0 AS i04,
           collateral_ok AND b_rows >= 2 AS multiple_borrower,
           collateral_ok AND b_rows = 1 AS borrower_ok,
           COALESCE(income_c > 0, FALSE) AS income_pos
    FROM e3
),
e5 AS (
    SELECT *,
           borrower_ok AND NOT income_pos AS i05,
           borrower_ok AND income_pos AS income_ok,
           CASE WHEN borrower_ok AND income_pos AND debt_c IS NOT NULL THEN
               SIGN(debt_c) * ((2 * ABS(debt_c) * 10000 + income_c) // (2 * income_c))
           END AS dti_h
    FROM e4
),
e6 AS (
    SELECT *,
           dti_h IS NOT NULL AND ABS(dti_h) > 99999 AS overflow,
           CASE WHEN ABS(dti_h) <= 99999 THEN dti_h END AS dti
    FROM e5
),
e7 AS (
    SELECT *,
           CASE WHEN score >= 720 THEN 1 WHEN score BETWEEN 680 AND 719 THEN 2
                WHEN score BETWEEN 640 AND 679 THEN 3 ELSE 4 END AS band
    FROM e6
),
e8 AS (
    SELECT *,
           income_ok AND COALESCE(ABS(dti - sdti_h) > 100, FALSE) AS i06,
           income_ok AND band = 1 AND COALESCE(dti > 4500, FALSE) AS i07,
           income_ok AND band = 2 AND COALESCE(dti > 4000, FALSE) AS i08,
           income_ok AND band = 3 AND COALESCE(dti > 3500, FALSE) AS i09,
           income_ok AND band = 4 AND COALESCE(dti > 3000, FALSE) AS i10,
           borrower_ok AND market_date IS NULL AS i11
    FROM e7
),
e9 AS (
    SELECT *, borrower_ok AND NOT (i05 OR i06 OR i07 OR i08 OR i09 OR i10 OR i11) AS rate_ok FROM e8
),
f AS (
    SELECT *,
           rate_ok AND COALESCE(interest_rate > market_rate + 3.0, FALSE) AS i12,
           rate_ok AND COALESCE(loan_type = 'Fixed' AND (interest_rate < 2 OR interest_rate > 10), FALSE) AS i13,
           rate_ok AND COALESCE(loan_type = 'ARM' AND (interest_rate < 1.5 OR interest_rate > 8), FALSE) AS i14,
           collateral_ok AND COALESCE(loan_term < 10 OR loan_term > 30, FALSE) AS i15,
           collateral_ok AND COALESCE(score < 300 OR score > 850, FALSE) AS i16,
           collateral_ok AND COALESCE(co_score IS NOT NULL AND (co_score < 300 OR co_score > 850), FALSE) AS i17,
           collateral_ok AND COALESCE(first_payment_date < origination_date, FALSE) AS i18,
           collateral_ok AND COALESCE((d > 0 AND cltv_h * d < a_h) OR (d < 0 AND cltv_h * d > a_h), FALSE) AS i19,
           collateral_ok AND COALESCE(first_time_homebuyer = 'Y' AND loan_purpose <> ''
                                      AND loan_purpose <> 'Purchase', FALSE) AS i20,
           collateral_ok AND COALESCE(loan_purpose = 'Refinance' AND NOT has_mapping, FALSE) AS i21,
           prop_rows >= 2 OR zero_value OR multiple_borrower OR overflow AS row_fault,
           -- LTV in thousandths and hundredths, rounded half away from zero
           CASE WHEN av_known AND NOT zero_value AND upb_c IS NOT NULL THEN
               SIGN(upb_c * n * d) * ((2 * ABS(upb_c * n) * 10000000 + ABS(d)) // (2 * ABS(d)))
           END AS ltv_k,
           CASE WHEN av_known AND NOT zero_value AND upb_c IS NOT NULL THEN
               SIGN(upb_c * n * d) * ((2 * ABS(upb_c * n) * 1000000 + ABS(d)) // (2 * ABS(d)))
           END AS ltv_h
    FROM e9
),
g AS (
    SELECT * FROM f WHERE NOT row_fault
),
rows AS (
    SELECT loan_id, 'Data Validation' AS error_type, 'Critical' AS error_severity, 'Property Data' AS field_name,
           'Property data must exist for each loan' AS validation_rule, 'Property data missing' AS error_message,
           'I01' AS rule_id, CAST(NULL AS DECIMAL(20, 3)) AS observed_value
    FROM g WHERE i01
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Critical', 'Appraised Value', 'Appraised Value is required to calculate LTV',
           'Appraised Value is missing or invalid.', 'I02', NULL
    FROM g WHERE i02
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'LTV', 'LTV must be <= 97%',
           'Loan has LTV of ' || CASE WHEN ltv_h >= 10000 THEN ' ##.##' ELSE printf('%6.2f', ltv_h / 100.0) END
               || '%, which exceeds the maximum allowed.',
           'I03', CAST(ltv_k AS DECIMAL(38, 0)) / 1000
    FROM g WHERE i03
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Critical', 'Borrower Data', 'Borrower data must exist for each loan',
           'Borrower data missing', 'I04', NULL
    FROM g WHERE i04
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Critical', 'Monthly_Income', 'Monthly Income must be provided and greater than 0',
           'Missing or invalid Monthly Income', 'I05', NULL
    FROM g WHERE i05
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Debt_to_Income', 'Calculated DTI must match provided DTI within 1%',
           'Mismatch between calculated and provided DTI', 'I06', CAST(dti AS DECIMAL(38, 0)) / 100
    FROM g WHERE i06
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Debt_to_Income', 'DTI must be <= 45% for credit score >= 720',
           'DTI exceeds allowed limit for high credit score', 'I07', CAST(dti AS DECIMAL(38, 0)) / 100
    FROM g WHERE i07
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Debt_to_Income', 'DTI must be <= 40% for credit score between 680 and 719',
           'DTI exceeds allowed limit for medium credit score', 'I08', CAST(dti AS DECIMAL(38, 0)) / 100
    FROM g WHERE i08
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Debt_to_Income', 'DTI must be <= 35% for credit score between 640 and 679',
           'DTI exceeds allowed limit for low credit score', 'I09', CAST(dti AS DECIMAL(38, 0)) / 100
    FROM g WHERE i09
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Debt_to_Income', 'DTI must be <= 30% for credit score < 640',
           'DTI exceeds allowed limit for very low credit score', 'I10', CAST(dti AS DECIMAL(38, 0)) / 100
    FROM g WHERE i10
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Critical', 'Market_Rate',
           'Market rate data must be available for interest rate validation', 'Missing market rate data', 'I11', NULL
    FROM g WHERE i11
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Interest_Rate',
           'Interest Rate must not exceed market rate plus permissible spread',
           'Interest Rate exceeds maximum allowed limit', 'I12', interest_rate
    FROM g WHERE i12
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Interest_Rate', 'Fixed loans must have Interest Rate between 2% and 10%',
           'Invalid Interest Rate for Fixed Loan', 'I13', interest_rate
    FROM g WHERE i13
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Interest_Rate', 'ARM loans must have Interest Rate between 1.5% and 8%',
           'Invalid Interest Rate for ARM Loan', 'I14', interest_rate
    FROM g WHERE i14
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Loan_Term', 'Loan Term must be between 10 and 30 years',
           'Invalid Loan Term', 'I15', loan_term
    FROM g WHERE i15
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Borrower_Credit_Score', 'Credit Score must be between 300 and 850',
           'Invalid Borrower Credit Score', 'I16', score
    FROM g WHERE i16
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Co_Borrower_Credit_Score', 'Credit Score must be between 300 and 850',
           'Invalid Co-Borrower Credit Score', 'I17', co_score
    FROM g WHERE i17
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'First_Payment_Date',
           'First Payment Date cannot be earlier than Origination Date', 'Invalid Payment Date', 'I18', NULL
    FROM g WHERE i18
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'CLTV', 'CLTV must be >= LTV', 'Invalid CLTV', 'I19', cltv
    FROM g WHERE i19
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Loan_Purpose', 'First Time Homebuyer loans must be Purchase',
           'Mismatch in Loan Purpose', 'I20', NULL
    FROM g WHERE i20
    UNION ALL
    SELECT loan_id, 'Data Validation', 'Major', 'Loan_ID', 'Refinance loans must have mapping in Mapping_File',
           'Missing mapping for Refinance Loan', 'I21', NULL
    FROM g WHERE i21
)
SELECT loan_id, error_type, error_severity, field_name, validation_rule, error_message,
       'Y' AS user_action_required, TIMESTAMP '2025-01-01 00:00:00' AS error_date, rule_id,
       CAST(observed_value AS DECIMAL(20, 3)) AS observed_value
FROM rows
