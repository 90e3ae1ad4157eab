-- Rate of the latest-dated row per (rate_type, rate_term); future dates included.
WITH latest AS (
    SELECT rate_type, rate_term, MAX(effective_date) AS effective_date
    FROM market_rate WHERE effective_date IS NOT NULL GROUP BY rate_type, rate_term
)
SELECT DISTINCT l.rate_type, l.rate_term, r.current_rate, l.effective_date
FROM latest l
JOIN market_rate r ON r.rate_type = l.rate_type AND r.rate_term = l.rate_term AND r.effective_date = l.effective_date
