WITH per_policy AS (
  SELECT as_of_date, policy_no, count(*) AS lines,
         CAST(coalesce(sum(our_premium), 0) AS DECIMAL(30,4)) AS premium
  FROM ledger_entries GROUP BY as_of_date, policy_no
),
totals AS (SELECT as_of_date, count(*) AS n FROM ledger_entries GROUP BY as_of_date)
SELECT p.as_of_date, p.policy_no, p.lines, p.lines / t.n AS line_share, p.premium
FROM per_policy p JOIN totals t ON p.as_of_date = t.as_of_date
WHERE p.lines > 0.01 * t.n
