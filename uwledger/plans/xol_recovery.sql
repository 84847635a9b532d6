WITH /*segments*/
SELECT as_of_date, policy_no, insured_name, retained, xol_amount FROM recovery
