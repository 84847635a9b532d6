WITH /*segments*/
SELECT as_of_date, policy_no, insured_name, gross_claim, ri_claim, net_claim FROM xol_claims
