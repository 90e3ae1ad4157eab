-- Loans over the LTV limit per pool as property values fall; amounts in integer cents.
WITH appraised AS (
    SELECT property_id, SUM(CAST((sale_price + adjustments) * 100 AS HUGEINT)) AS total, COUNT(*) AS n
    FROM comparable_sales GROUP BY property_id
    HAVING COUNT(*) = COUNT(sale_price + adjustments)
), single AS (
    SELECT loan_id, MIN(property_id) AS property_id FROM property GROUP BY loan_id HAVING COUNT(*) = 1
), book AS (
    SELECT l.reference_pool_id, l.current_upb, CAST(l.current_upb * 100 AS HUGEINT) AS upb, a.total, a.n,
           COALESCE(a.total > 0 AND l.current_upb IS NOT NULL, FALSE) AS covered
    FROM loan l LEFT JOIN single s USING (loan_id) LEFT JOIN appraised a ON a.property_id = s.property_id
), falls AS (
    SELECT UNNEST([100, 95, 90, 80, 70]) AS percent
)
SELECT CAST(percent / 100 AS DECIMAL(3, 2)) AS adjustment, reference_pool_id, COUNT(*) AS loans,
       COUNT(*) FILTER (covered) AS covered_loans,
       COUNT(*) FILTER (covered AND upb * 100 * n * 100 > 97 * total * percent) AS loans_over,
       COALESCE(SUM(current_upb) FILTER (covered AND upb * 100 * n * 100 > 97 * total * percent), 0) AS upb_over
FROM book CROSS JOIN falls
GROUP BY percent, reference_pool_id
