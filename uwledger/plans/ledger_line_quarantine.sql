WITH tagged AS (
  SELECT row_seq, as_of_date, policy_no,
         CASE WHEN eff_date IS NULL THEN 'no_start'
              WHEN exp_date < eff_date THEN 'end_before_start'
              WHEN coalesce(our_premium, 0) = 0 AND coalesce(claim_os, 0) = 0
                   AND coalesce(claim_paid, 0) = 0 AND coalesce(claim_os_ri, 0) = 0 THEN 'empty'
         END AS reason
  FROM ledger_entries
)
SELECT row_seq, as_of_date, policy_no, reason FROM tagged WHERE reason IS NOT NULL
