-- Book loans' rates less the market rate in force at their origination.
WITH dated AS (
    SELECT l.loan_id, l.interest_rate,
           (SELECT MAX(r.effective_date) FROM market_rate r
            WHERE r.rate_type = l.loan_type AND r.rate_term = l.loan_term AND r.effective_date <= l.origination_date) AS effective_date,
           l.loan_type, l.loan_term
    FROM loan l
)
SELECT d.loan_id, d.interest_rate, r.current_rate AS market_rate, d.effective_date,
       d.interest_rate - r.current_rate AS spread, d.interest_rate - r.current_rate > 3 AS over_limit
FROM dated d
LEFT JOIN (SELECT DISTINCT rate_type, rate_term, effective_date, current_rate FROM market_rate) r
  ON r.rate_type = d.loan_type AND r.rate_term = d.loan_term AND r.effective_date = d.effective_date
