-- LTV of staged rows whose loan has exactly one property row, against that
-- property's appraised value times 0.95; NULL (and zero_divisor) at value 0.
WITH comp AS (
    SELECT property_id,
           CASE WHEN COUNT(sale_price + adjustments) = COUNT(*)
                THEN CAST(SUM(sale_price + adjustments) AS DOUBLE) * 0.95 / COUNT(*) END AS adjusted_value,
           COUNT(sale_price + adjustments) = COUNT(*) AND SUM(sale_price + adjustments) = 0 AS zero
    FROM comparable_sales
    GROUP BY property_id
),
one AS (
    SELECT loan_id, MIN(property_id) AS property_id
    FROM property
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
    HAVING COUNT(*) = 1
)
SELECT s.loan_id, o.property_id, s.original_upb, CAST(c.adjusted_value AS DECIMAL(38,10)) AS adjusted_value,
       CAST(CASE WHEN NOT c.zero THEN CAST(s.original_upb AS DOUBLE) * 100 / c.adjusted_value END AS DECIMAL(38,10)) AS ltv,
       COALESCE(c.zero, FALSE) AS zero_divisor
FROM loan_staging s
JOIN one o ON o.loan_id = s.loan_id
LEFT JOIN comp c ON c.property_id = o.property_id
