-- Total cost per active foreclosure and (non-NULL) cost type, all statuses.
SELECT c.loan_id, c.cost_type, CAST(SUM(c.cost_amount) AS DECIMAL(22, 2)) AS total_cost, COUNT(*) AS cost_rows
FROM foreclosure_costs c
WHERE c.cost_type IS NOT NULL
  AND c.loan_id IN (SELECT loan_id FROM loan WHERE foreclosure_status = 'Active')
GROUP BY c.loan_id, c.cost_type
