-- Delinquent statuses without a newer one before their due date, by level.
SELECT s.status_id, CAST(l.days AS INTEGER) AS days, s.loan_id, s.status_date, s.status_date + to_days(l.days) AS due_at
FROM loan_status s, (VALUES (60), (180), (365)) l(days)
WHERE s.delinquency_flag = 'Y'
  AND s.status_date + to_days(l.days) <= (SELECT MAX(status_date) FROM loan_status)
  AND NOT EXISTS (
      SELECT 1 FROM loan_status n
      WHERE n.loan_id = s.loan_id AND n.status_date < s.status_date + to_days(l.days)
        AND (n.status_date > s.status_date OR n.status_date = s.status_date AND n.status_id > s.status_id))
