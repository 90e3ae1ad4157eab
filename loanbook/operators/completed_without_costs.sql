-- Completed foreclosures with no cost rows at all.
SELECT l.loan_id, 'Foreclosure Completion Validation' AS error_type, 'Critical' AS error_severity,
       'Cost_Status' AS field_name,
       'No foreclosure costs found, but foreclosure marked as completed' AS validation_rule,
       'Foreclosure completion check failed' AS error_message, 'Y' AS user_action_required,
       TIMESTAMP '2025-01-01 00:00:00' AS error_date, 'F05' AS rule_id, CAST(NULL AS DECIMAL(20, 3)) AS observed_value
FROM loan l
WHERE l.foreclosure_status = 'Foreclosure Completed'
  AND NOT EXISTS (SELECT 1 FROM foreclosure_costs c WHERE c.loan_id = l.loan_id)
