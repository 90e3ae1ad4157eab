-- Loans originated in 2012 with an active foreclosure started from 2012-06-01.
SELECT loan_id, original_upb, ltv, origination_date, foreclosure_status, foreclosure_start_date
FROM loan
WHERE origination_date BETWEEN TIMESTAMP '2012-01-01 00:00:00' AND TIMESTAMP '2012-12-31 00:00:00'
  AND foreclosure_status = 'Active'
  AND foreclosure_start_date >= TIMESTAMP '2012-06-01 00:00:00'
ORDER BY loan_id
