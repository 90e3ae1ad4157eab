-- Eligibility LTV of book loans from the property's stated value times 0.95.
SELECT l.loan_id, p.property_id, p.property_value,
       p.property_value * 0.95 AS adjusted_value,
       CAST(CASE WHEN p.property_value <> 0
            THEN CAST(l.original_upb AS DOUBLE) * 100 / (CAST(p.property_value AS DOUBLE) * 0.95) END AS DECIMAL(38,10)) AS ltv
FROM loan l
LEFT JOIN property p ON p.loan_id = l.loan_id
