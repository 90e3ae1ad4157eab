-- Book loans whose valuation method is NULL or not a code of the lookup.
SELECT l.loan_id, 'Data Validation' AS error_type, 'Critical' AS error_severity,
       'Property_Valuation_Method' AS field_name, 'Must be A, C, P, R, W, or O' AS validation_rule,
       'Invalid property valuation method' AS error_message, 'Y' AS user_action_required,
       TIMESTAMP '2025-01-01 00:00:00' AS error_date, 'M01' AS rule_id, CAST(NULL AS DECIMAL(20, 3)) AS observed_value
FROM loan l
WHERE l.property_valuation_method IS NULL
   OR l.property_valuation_method NOT IN (SELECT valuation_code FROM valuation_method_lookup
                                          WHERE valuation_code IS NOT NULL)
