-- Completed foreclosures holding a cost whose status is set and not Paid.
SELECT l.loan_id, 'Foreclosure Completion Validation' AS error_type, 'Critical' AS error_severity,
       'Cost_Status' AS field_name,
       'All foreclosure costs must be fully paid before foreclosure completion' AS validation_rule,
       'Unpaid foreclosure costs found for Loan' AS error_message, 'Y' AS user_action_required,
       TIMESTAMP '2025-01-01 00:00:00' AS error_date, 'F04' AS rule_id, CAST(NULL AS DECIMAL(20, 3)) AS observed_value
FROM loan l
WHERE l.foreclosure_status = 'Foreclosure Completed'
  AND EXISTS (SELECT 1 FROM foreclosure_costs c
              WHERE c.loan_id = l.loan_id AND c.cost_status IS NOT NULL AND c.cost_status <> 'Paid')
