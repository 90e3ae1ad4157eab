-- Appraised value per property: mean of sale price plus adjustment over all of
-- its comparables; NULL when any comparable lacks either term.
SELECT property_id,
       CASE WHEN COUNT(sale_price + adjustments) = COUNT(*)
            THEN CAST(SUM(sale_price + adjustments) AS DOUBLE) / COUNT(*) END AS appraised_value,
       COUNT(*) AS comparable_count
FROM comparable_sales
GROUP BY property_id
