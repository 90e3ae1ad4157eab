-- Values outside the declared allowed lists (exact match; NULL passes).
SELECT 'loan_status' AS table_name, 'delinquency_flag' AS column_name, CAST(status_id AS VARCHAR) AS row_key,
       delinquency_flag AS value
FROM loan_status WHERE delinquency_flag IS NOT NULL AND delinquency_flag NOT IN ('Y', 'N')
UNION ALL
SELECT 'loan_status', 'foreclosure_flag', CAST(status_id AS VARCHAR), foreclosure_flag
FROM loan_status WHERE foreclosure_flag IS NOT NULL AND foreclosure_flag NOT IN ('Y', 'N')
UNION ALL
SELECT 'foreclosure_costs', 'cost_status', CAST(cost_id AS VARCHAR), cost_status
FROM foreclosure_costs WHERE cost_status IS NOT NULL AND cost_status NOT IN ('Pending', 'Paid', 'Disputed')
UNION ALL
SELECT 'refinance_documents', 'document_status', CAST(document_id AS VARCHAR), document_status
FROM refinance_documents
WHERE document_status IS NOT NULL AND document_status NOT IN ('Pending', 'Approved', 'Rejected')
