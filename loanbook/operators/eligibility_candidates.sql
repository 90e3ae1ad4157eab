-- Candidate combinations of the eligibility screen: fixed-rate loans originated
-- after 2000-01-01 with each active non-delinquent status row, each modification
-- row flagged N or NULL (or none) and each property row (or none).
SELECT b.loan_id, s.status_id, m.modification_id, p.property_id, p.property_value
FROM loan b
JOIN loan_status s ON s.loan_id = b.loan_id AND s.loan_status = 'Active' AND s.delinquency_flag = 'N'
LEFT JOIN loan_modification m ON m.loan_id = b.loan_id
LEFT JOIN property p ON p.loan_id = b.loan_id
WHERE b.loan_type IN ('Fixed') AND b.origination_date > TIMESTAMP '2000-01-01 00:00:00'
  AND (m.modification_flag IS NULL OR m.modification_flag = 'N')
