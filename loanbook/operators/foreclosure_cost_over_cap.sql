-- Active foreclosures whose total cost of one type exceeds 10000.
WITH t AS (
    SELECT c.loan_id, c.cost_type, SUM(c.cost_amount) AS total_cost
    FROM foreclosure_costs c
    WHERE c.cost_type IS NOT NULL
      AND c.loan_id IN (SELECT loan_id FROM loan WHERE foreclosure_status = 'Active')
    GROUP BY c.loan_id, c.cost_type
)
SELECT loan_id, 'Foreclosure Cost Compliance' AS error_type, 'Critical' AS error_severity, cost_type AS field_name,
       'Total cost must not exceed 10000' AS validation_rule,
       'Total foreclosure cost for type "' || cost_type || '" exceeds limit' AS error_message,
       'Y' AS user_action_required, TIMESTAMP '2025-01-01 00:00:00' AS error_date, 'F02' AS rule_id,
       CAST(total_cost AS DECIMAL(20, 3)) AS observed_value
FROM t WHERE total_cost > 10000
