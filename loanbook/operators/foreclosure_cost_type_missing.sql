-- Active foreclosures with no cost row of a required type (any status).
WITH req(cost_type) AS (VALUES ('Appraisal Fee'), ('Legal Fees'), ('Property Maintenance')),
wanted AS (
    SELECT l.loan_id, r.cost_type FROM loan l, req r WHERE l.foreclosure_status = 'Active'
)
SELECT w.loan_id, 'Foreclosure Cost Compliance' AS error_type, 'Major' AS error_severity, w.cost_type AS field_name,
       'Required foreclosure cost type is missing' AS validation_rule,
       'No cost found for type "' || w.cost_type || '"' AS error_message,
       'Y' AS user_action_required, TIMESTAMP '2025-01-01 00:00:00' AS error_date, 'F03' AS rule_id,
       CAST(NULL AS DECIMAL(20, 3)) AS observed_value
FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM foreclosure_costs c WHERE c.loan_id = w.loan_id AND c.cost_type = w.cost_type)
