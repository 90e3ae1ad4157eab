-- Active foreclosures with no pending appraisal, legal or maintenance cost.
SELECT l.loan_id, 'Foreclosure Compliance' AS error_type, 'Critical' AS error_severity,
       'Foreclosure Costs' AS field_name,
       'Loans in foreclosure require appraisal, legal, and maintenance costs' AS validation_rule,
       'Missing required foreclosure costs for compliance' AS error_message, 'Y' AS user_action_required,
       TIMESTAMP '2025-01-01 00:00:00' AS error_date, 'F06' AS rule_id, CAST(NULL AS DECIMAL(20, 3)) AS observed_value
FROM loan l
WHERE l.foreclosure_status = 'Active'
  AND NOT EXISTS (SELECT 1 FROM foreclosure_costs c
                  WHERE c.loan_id = l.loan_id AND c.cost_status = 'Pending'
                    AND c.cost_type IN ('Appraisal Fee', 'Legal Fees', 'Property Maintenance'))
