-- The newest version of every delivered loan and the number of its rows.
SELECT loan_id, batch_id, delivery_id, delivered_at, COUNT(*) OVER (PARTITION BY loan_id) AS rows_received,
       * EXCLUDE (loan_id, batch_id, delivery_id, delivered_at)
FROM loan_deliveries
WHERE loan_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY batch_id DESC, delivery_id DESC) = 1
