-- Appraised value and the value adjusted by the 0.95 market-conditions factor.
SELECT property_id,
       CASE WHEN COUNT(sale_price + adjustments) = COUNT(*)
            THEN CAST(SUM(sale_price + adjustments) AS DOUBLE) / COUNT(*) END AS appraised_value,
       CASE WHEN COUNT(sale_price + adjustments) = COUNT(*)
            THEN CAST(SUM(sale_price + adjustments) AS DOUBLE) * 0.95 / COUNT(*) END AS adjusted_value
FROM comparable_sales
GROUP BY property_id
