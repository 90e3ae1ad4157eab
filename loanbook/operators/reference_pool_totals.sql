-- Loans and balances per reference pool of the book (NULL pool as its own row).
SELECT reference_pool_id,
       COUNT(*) AS number_of_loans,
       CAST(SUM(current_upb) AS DECIMAL(22, 2)) AS total_upb,
       CAST(SUM(original_upb) AS DECIMAL(22, 2)) AS total_original_upb
FROM loan
GROUP BY reference_pool_id
