-- Term-360 loans with a text line each and the number of rows fetched.
SELECT loan_id, interest_rate, loan_term,
       'Loan ID: ' || COALESCE(loan_id, '') || ', Interest Rate: '
           || COALESCE(regexp_replace(regexp_replace(regexp_replace(CAST(interest_rate AS VARCHAR), '0+$', ''),
                                                     '\.$', ''), '^(-?)0\.', '\1.'), '')
           || ', Loan Term: ' || COALESCE(CAST(loan_term AS VARCHAR), '') AS line,
       COUNT(*) OVER () AS fetched
FROM loan WHERE loan_term = 360
