WITH /*segments*/
SELECT as_of_date, policy_no, insured_name, account_name, account_name_proxy, reclass_tob, sob_group,
       cob, lob, tob, branch, is_fronting, is_group, equipment_class, pckg_desc,
       premium, discount, commission, ri_premium, ri_comm, gross_claim, ri_claim,
       marketing_group, eff_date, exp_date
FROM segments
