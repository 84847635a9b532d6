WITH /*segments*/,
claims AS (
  SELECT l.as_of_date, l.policy_no, l.insured_name, CAST(e.booked_at AS DATE) AS booked_day, l.gross_claim - l.ri_claim AS claim
  FROM lines l
  JOIN (SELECT DISTINCT row_seq, booked_at FROM ledger_entries) e ON e.row_seq = l.row_seq
  WHERE EXISTS (
    SELECT 1 FROM scoped s
    WHERE s.as_of_date = l.as_of_date AND s.policy_no = l.policy_no AND s.insured_name IS NOT DISTINCT FROM l.insured_name
      AND s.account_name = l.account_name AND s.account_name_proxy IS NOT DISTINCT FROM l.account_name_proxy
      AND s.reclass_tob IS NOT DISTINCT FROM l.reclass_tob AND s.sob_group IS NOT DISTINCT FROM l.sob_group
      AND s.cob = l.cob AND s.lob IS NOT DISTINCT FROM l.lob AND s.tob = l.tob AND s.branch = l.branch
      AND s.is_fronting IS NOT DISTINCT FROM l.is_fronting AND s.is_group = l.is_group
      AND s.equipment_class = l.equipment_class AND s.pckg_desc IS NOT DISTINCT FROM l.pckg_desc
  )
),
days AS (
  SELECT as_of_date, policy_no, insured_name, booked_day, CAST(sum(claim) AS DECIMAL(30,4)) AS claim
  FROM claims WHERE policy_no IN (SELECT policy_no FROM xol_terms WHERE kind = 'cap')
  GROUP BY ALL HAVING bool_or(claim <> 0)
),
totals AS (
  SELECT *, CAST(sum(claim) OVER (PARTITION BY as_of_date, policy_no, insured_name ORDER BY booked_day) AS DECIMAL(30,4)) AS claim_to_date FROM days
)
SELECT as_of_date, t.policy_no, insured_name, booked_day, claim, claim_to_date,
       least(CAST(claim_to_date AS DOUBLE), retention) AS retained,
       CAST(claim_to_date AS DOUBLE) - least(CAST(claim_to_date AS DOUBLE), retention) AS recovery,
       CAST(claim_to_date AS DOUBLE) >= retention AS used_up
FROM totals t JOIN xol_terms x ON x.policy_no = t.policy_no
