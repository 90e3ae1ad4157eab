-- Eligibility status after the targeted-refinance check: in-scope loans
-- without a finding are marked GSE_REF_ELIG, all others keep their value.
WITH docs AS (
    SELECT DISTINCT loan_id FROM refinance_documents WHERE loan_id IS NOT NULL
)
SELECT l.loan_id,
       CASE WHEN l.property_valuation_method = 'R'
                 AND NOT COALESCE(l.income_documentation_status IS NOT NULL
                                  AND l.income_documentation_status <> 'Verified', FALSE)
                 AND NOT COALESCE(l.borrower_credit_score < 680, FALSE)
                 AND d.loan_id IS NOT NULL
            THEN 'GSE_REF_ELIG' ELSE l.eligibility_status END AS eligibility_status
FROM loan l LEFT JOIN docs d ON l.loan_id = d.loan_id
