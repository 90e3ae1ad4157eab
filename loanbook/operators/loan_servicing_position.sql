-- Terms in force, latest status, unpaid costs and documents of each book loan.
SELECT l.loan_id,
       COALESCE((SELECT m.modified_interest_rate FROM loan_modification m
                 WHERE m.loan_id = l.loan_id AND m.modification_flag = 'Y'
                 ORDER BY m.modification_date DESC NULLS LAST, m.modification_id DESC LIMIT 1), l.interest_rate) AS current_rate,
       COALESCE((SELECT m.modified_upb FROM loan_modification m
                 WHERE m.loan_id = l.loan_id AND m.modification_flag = 'Y'
                 ORDER BY m.modification_date DESC NULLS LAST, m.modification_id DESC LIMIT 1), l.current_upb) AS current_upb,
       COALESCE((SELECT SUM(m.principal_forgiveness) FROM loan_modification m
                 WHERE m.loan_id = l.loan_id AND m.modification_flag = 'Y'), 0) AS principal_forgiven,
       (SELECT s.loan_status FROM loan_status s WHERE s.loan_id = l.loan_id
        ORDER BY s.status_date DESC NULLS LAST, s.status_id DESC LIMIT 1) AS loan_status,
       (SELECT s.delinquency_flag FROM loan_status s WHERE s.loan_id = l.loan_id
        ORDER BY s.status_date DESC NULLS LAST, s.status_id DESC LIMIT 1) AS delinquency_flag,
       COALESCE((SELECT SUM(c.cost_amount) FROM foreclosure_costs c
                 WHERE c.loan_id = l.loan_id AND c.cost_status <> 'Paid'), 0) AS unpaid_costs,
       (SELECT COUNT(*) FROM refinance_documents d WHERE d.loan_id = l.loan_id) AS documents
FROM loan l
