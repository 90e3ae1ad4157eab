-- Book loans by the status in force at each month's end.
WITH history AS (
    SELECT s.*, l.original_upb
    FROM loan_status s JOIN loan l USING (loan_id)
    WHERE s.status_date IS NOT NULL
), months AS (
    SELECT UNNEST(generate_series(date_trunc('month', MIN(status_date)), date_trunc('month', MAX(status_date)), INTERVAL 1 MONTH)) AS month
    FROM history
), in_force AS (
    SELECT CAST(m.month AS DATE) AS month, h.*
    FROM months m JOIN history h ON h.status_date < m.month + INTERVAL 1 MONTH
    QUALIFY ROW_NUMBER() OVER (PARTITION BY m.month, h.loan_id ORDER BY h.status_date DESC, h.status_id DESC) = 1
)
SELECT month, loan_status, COUNT(*) AS loans,
       COUNT(*) FILTER (delinquency_flag = 'Y') AS delinquent_loans, SUM(original_upb) AS original_upb
FROM in_force
GROUP BY month, loan_status
