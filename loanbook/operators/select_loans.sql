-- Book loans with term 360.
SELECT loan_id, loan_term, loan_type, interest_rate FROM loan WHERE loan_term = 360
