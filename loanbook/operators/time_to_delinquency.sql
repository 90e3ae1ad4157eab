-- Loans at risk and newly delinquent by months since origination, and the share never delinquent.
WITH ages AS (
    SELECT s.loan_id, s.delinquency_flag, YEAR(l.origination_date) AS origination_year,
           date_diff('month', l.origination_date, s.status_date) AS age
    FROM loan_status s JOIN loan l USING (loan_id)
), times AS (
    SELECT loan_id, origination_year, MIN(age) FILTER (delinquency_flag = 'Y') AS late, MAX(age) AS seen
    FROM ages WHERE age >= 0 GROUP BY ALL
), months AS (
    SELECT origination_year, UNNEST(range(0, MAX(COALESCE(late, seen)) + 1)) AS months FROM times GROUP BY origination_year
), counts AS (
    SELECT m.origination_year, m.months, COUNT(*) AS at_risk, COUNT(*) FILTER (t.late = m.months) AS newly_delinquent
    FROM months m JOIN times t ON t.origination_year = m.origination_year AND COALESCE(t.late, t.seen) >= m.months
    GROUP BY ALL
)
SELECT CAST(c.origination_year AS INTEGER) AS origination_year, CAST(c.months AS INTEGER) AS months, c.at_risk, c.newly_delinquent,
       (SELECT PRODUCT(1 - e.newly_delinquent / e.at_risk) FROM counts e
        WHERE e.origination_year = c.origination_year AND e.months <= c.months) AS never_delinquent
FROM counts c
