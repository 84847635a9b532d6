WITH per_policy AS (
  SELECT as_of_date, cob, policy_no,
         CAST(sum(coalesce(claim_os, 0) - coalesce(claim_paid, 0) - coalesce(claim_salvage, 0) - coalesce(claim_vatx, 0))
              AS DECIMAL(30,4)) AS gross_claim
  FROM ledger_entries GROUP BY as_of_date, cob, policy_no
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of_date, cob ORDER BY gross_claim DESC, policy_no ASC) AS INTEGER) AS rank
  FROM per_policy
)
SELECT as_of_date, cob, rank, policy_no, gross_claim FROM ranked WHERE rank <= 20
