-- Per staged row and matching property row: appraised value, the value times
-- 0.95 and the LTV on the original balance; NULLs where collateral is missing.
-- Values are stated at the ten decimals of the result type.
WITH comp AS (
    SELECT property_id,
           CASE WHEN COUNT(sale_price + adjustments) = COUNT(*)
                THEN CAST(SUM(sale_price + adjustments) AS DOUBLE) / COUNT(*) END AS appraised_value,
           CASE WHEN COUNT(sale_price + adjustments) = COUNT(*)
                THEN CAST(SUM(sale_price + adjustments) AS DOUBLE) * 0.95 / COUNT(*) END AS adjusted_value,
           COUNT(sale_price + adjustments) = COUNT(*) AND SUM(sale_price + adjustments) = 0 AS zero
    FROM comparable_sales
    GROUP BY property_id
)
SELECT s.loan_id, p.property_id,
       CAST(c.appraised_value AS DECIMAL(38,10)) AS appraised_value,
       CAST(c.adjusted_value AS DECIMAL(38,10)) AS adjusted_value,
       CAST(CASE WHEN NOT c.zero THEN CAST(s.original_upb AS DOUBLE) * 100 / c.adjusted_value END AS DECIMAL(38,10)) AS ltv
FROM loan_staging s
LEFT JOIN property p ON p.loan_id = s.loan_id
LEFT JOIN comp c ON c.property_id = p.property_id
