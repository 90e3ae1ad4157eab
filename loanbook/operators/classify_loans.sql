-- Unfaulted staged rows: valid when no ingestion rule fired, with the number of findings.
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
k AS (
    SELECT *, (CAST(i01 AS INTEGER) + CAST(i02 AS INTEGER) + CAST(i03 AS INTEGER) + CAST(i04 AS INTEGER) + CAST(i05 AS INTEGER) + CAST(i06 AS INTEGER) + CAST(i07 AS INTEGER) + CAST(i08 AS INTEGER) + CAST(i09 AS INTEGER) + CAST(i10 AS INTEGER) + CAST(i11 AS INTEGER) + CAST(i12 AS INTEGER) + CAST(i13 AS INTEGER) + CAST(i14 AS INTEGER) + CAST(i15 AS INTEGER) + CAST(i16 AS INTEGER) + CAST(i17 AS INTEGER) + CAST(i18 AS INTEGER) + CAST(i19 AS INTEGER) + CAST(i20 AS INTEGER) + CAST(i21 AS INTEGER)) AS fc, NOT row_fault AND NOT (i01 OR i02 OR i03 OR i04 OR i05 OR i06 OR i07 OR i08 OR i09 OR i10 OR i11 OR i12 OR i13 OR i14 OR i15 OR i16 OR i17 OR i18 OR i19 OR i20 OR i21) AS pre_valid FROM f
),
vc AS (
    SELECT loan_id, COUNT(*) AS vrows FROM k WHERE pre_valid AND loan_id IS NOT NULL GROUP BY loan_id
),
booked AS (
    SELECT DISTINCT loan_id FROM loan WHERE loan_id IS NOT NULL
),
z AS (
    SELECT k.*,
           k.pre_valid AND COALESCE(vc.vrows > 1, FALSE) AS duplicate_id,
           k.pre_valid AND bk.loan_id IS NOT NULL AS existing_id
    FROM k
    LEFT JOIN vc ON k.loan_id = vc.loan_id
    LEFT JOIN booked bk ON k.loan_id = bk.loan_id
),
zz AS (
    SELECT *, row_fault OR duplicate_id OR existing_id AS faulted FROM z
)
SELECT loan_id, fc = 0 AS valid, CAST(fc AS INTEGER) AS finding_count FROM zz WHERE NOT faulted
