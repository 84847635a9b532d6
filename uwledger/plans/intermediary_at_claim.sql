WITH lines AS (
  SELECT DISTINCT row_seq, as_of_date, policy_no, booked_at, account_name, our_premium,
         CAST(coalesce(claim_os, 0) - coalesce(claim_paid, 0) - coalesce(claim_salvage, 0) - coalesce(claim_vatx, 0) AS DECIMAL(24,4)) AS gross_claim
  FROM ledger_entries
)
SELECT c.row_seq, c.as_of_date, c.policy_no, c.gross_claim, c.account_name AS claim_account,
       p.account_name AS holder, p.row_seq AS held_line
FROM lines c
LEFT JOIN lines p ON p.as_of_date = c.as_of_date AND p.policy_no = c.policy_no AND p.our_premium > 0 AND p.booked_at < c.booked_at
WHERE c.gross_claim <> 0
QUALIFY row_number() OVER (PARTITION BY c.row_seq ORDER BY p.booked_at DESC NULLS LAST, p.row_seq DESC) = 1
