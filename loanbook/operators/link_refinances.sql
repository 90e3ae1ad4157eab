-- Book loans with refinanced_loan_id from the mapping row of greatest mapping_id.
WITH latest AS (
    SELECT original_loan_id, MAX(mapping_id) AS mapping_id
    FROM mapping_file
    WHERE original_loan_id IS NOT NULL AND mapping_id IS NOT NULL
    GROUP BY original_loan_id
), target AS (
    SELECT m.original_loan_id, m.refinanced_loan_id
    FROM mapping_file m JOIN latest l ON m.original_loan_id = l.original_loan_id AND m.mapping_id = l.mapping_id
)
SELECT b.loan_id,
       CASE WHEN t.original_loan_id IS NOT NULL THEN t.refinanced_loan_id ELSE b.refinanced_loan_id END
           AS refinanced_loan_id,
       t.original_loan_id IS NOT NULL AS relinked
FROM loan b LEFT JOIN target t ON b.loan_id = t.original_loan_id
