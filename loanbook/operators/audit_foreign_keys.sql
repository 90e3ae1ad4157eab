-- Non-NULL loan references matching no loan of the book or the staged batch.
WITH known AS (
    SELECT loan_id FROM loan WHERE loan_id IS NOT NULL
    UNION
    SELECT loan_id FROM loan_staging WHERE loan_id IS NOT NULL
), refs AS (
    SELECT 'property' AS table_name, 'loan_id' AS column_name, property_id AS row_key, loan_id FROM property
    UNION ALL SELECT 'borrower', 'loan_id', borrower_id, loan_id FROM borrower
    UNION ALL SELECT 'loan_modification', 'loan_id', modification_id, loan_id FROM loan_modification
    UNION ALL SELECT 'mapping_file', 'original_loan_id', CAST(mapping_id AS VARCHAR), original_loan_id FROM mapping_file
    UNION ALL SELECT 'mapping_file', 'refinanced_loan_id', CAST(mapping_id AS VARCHAR), refinanced_loan_id FROM mapping_file
    UNION ALL SELECT 'foreclosure_costs', 'loan_id', CAST(cost_id AS VARCHAR), loan_id FROM foreclosure_costs
    UNION ALL SELECT 'refinance_documents', 'loan_id', CAST(document_id AS VARCHAR), loan_id FROM refinance_documents
    UNION ALL SELECT 'loan_status', 'loan_id', CAST(status_id AS VARCHAR), loan_id FROM loan_status
)
SELECT table_name, column_name, row_key, loan_id
FROM refs
WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM known)
