-- Numbered lines of the 2012 listing in loan id order.
WITH s AS (
    SELECT loan_id, original_upb, ltv, origination_date, foreclosure_status, foreclosure_start_date
    FROM loan
    WHERE origination_date BETWEEN TIMESTAMP '2012-01-01 00:00:00' AND TIMESTAMP '2012-12-31 00:00:00'
      AND foreclosure_status = 'Active'
      AND foreclosure_start_date >= TIMESTAMP '2012-06-01 00:00:00'
), t AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY loan_id) AS row_number,
           regexp_replace(regexp_replace(regexp_replace(CAST(original_upb AS VARCHAR), '0+$', ''), '\.$', ''),
                          '^(-?)0\.', '\1.') AS upb_text,
           regexp_replace(regexp_replace(regexp_replace(CAST(ltv AS VARCHAR), '0+$', ''), '\.$', ''),
                          '^(-?)0\.', '\1.') AS ltv_text
    FROM s
)
SELECT row_number, loan_id,
       CAST(row_number AS VARCHAR) || '. Loan ID: ' || COALESCE(loan_id, '') || ', Original UPB: '
           || COALESCE(upb_text, '') || ', LTV: ' || COALESCE(ltv_text, '') || '%, Origination Date: '
           || COALESCE(upper(strftime(origination_date, '%d-%b-%Y')), '') || ', Foreclosure Status: '
           || COALESCE(foreclosure_status, 'N/A') || ', Foreclosure Start Date: '
           || COALESCE(upper(strftime(foreclosure_start_date, '%d-%b-%Y')), 'N/A') AS line
FROM t
