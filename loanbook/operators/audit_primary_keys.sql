-- Declared key values that are NULL or held by more than one row, per table.
SELECT 'loan_deliveries' AS table_name, COALESCE(CAST(delivery_id AS VARCHAR), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN delivery_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM loan_deliveries GROUP BY delivery_id
HAVING (delivery_id IS NULL) OR COUNT(*) > 1
UNION ALL
SELECT 'loan' AS table_name, COALESCE(CAST(loan_id AS VARCHAR), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN loan_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM loan GROUP BY loan_id
HAVING (loan_id IS NULL) OR COUNT(*) > 1
UNION ALL
SELECT 'property' AS table_name, COALESCE(CAST(property_id AS VARCHAR), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN property_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM property GROUP BY property_id
HAVING (property_id IS NULL) OR COUNT(*) > 1
UNION ALL
SELECT 'borrower' AS table_name, COALESCE(CAST(borrower_id AS VARCHAR), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN borrower_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM borrower GROUP BY borrower_id
HAVING (borrower_id IS NULL) OR COUNT(*) > 1
UNION ALL
SELECT 'comparable_sales' AS table_name, COALESCE(CAST(comparable_id AS VARCHAR), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN comparable_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM comparable_sales GROUP BY comparable_id
HAVING (comparable_id IS NULL) OR COUNT(*) > 1
UNION ALL
SELECT 'market_rate' AS table_name, COALESCE(CAST(rate_type AS VARCHAR), '') || '|' || COALESCE(CAST(rate_term AS VARCHAR), '') || '|' || COALESCE(strftime(effective_date, '%Y-%m-%d %H:%M:%S'), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN rate_type IS NULL OR rate_term IS NULL OR effective_date IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM market_rate GROUP BY rate_type, rate_term, effective_date
HAVING (rate_type IS NULL OR rate_term IS NULL OR effective_date IS NULL) OR COUNT(*) > 1
UNION ALL
SELECT 'mapping_file' AS table_name, COALESCE(CAST(mapping_id AS VARCHAR), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN mapping_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM mapping_file GROUP BY mapping_id
HAVING (mapping_id IS NULL) OR COUNT(*) > 1
UNION ALL
SELECT 'foreclosure_costs' AS table_name, COALESCE(CAST(cost_id AS VARCHAR), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN cost_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM foreclosure_costs GROUP BY cost_id
HAVING (cost_id IS NULL) OR COUNT(*) > 1
UNION ALL
SELECT 'refinance_documents' AS table_name, COALESCE(CAST(document_id AS VARCHAR), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN document_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM refinance_documents GROUP BY document_id
HAVING (document_id IS NULL) OR COUNT(*) > 1
UNION ALL
SELECT 'loan_status' AS table_name, COALESCE(CAST(status_id AS VARCHAR), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN status_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM loan_status GROUP BY status_id
HAVING (status_id IS NULL) OR COUNT(*) > 1
UNION ALL
SELECT 'loan_modification' AS table_name, COALESCE(CAST(modification_id AS VARCHAR), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN modification_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM loan_modification GROUP BY modification_id
HAVING (modification_id IS NULL) OR COUNT(*) > 1
UNION ALL
SELECT 'valuation_method_lookup' AS table_name, COALESCE(CAST(valuation_code AS VARCHAR), '') AS key_value, COUNT(*) AS rows,
       CASE WHEN valuation_code IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM valuation_method_lookup GROUP BY valuation_code
HAVING (valuation_code IS NULL) OR COUNT(*) > 1
