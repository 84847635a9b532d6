-- Shared CTE: in-scope agent-channel segments with their row multiplicity
-- after the date-correction and recovery joins.
weighted AS (
  SELECT s.*, coalesce(m.m, 1) * coalesce(x.x, 1) AS w
  FROM scoped s
  LEFT JOIN fixes_m m ON s.policy_no = m.policy_no
  LEFT JOIN (SELECT as_of_date, policy_no, count(*) AS x FROM recovery GROUP BY ALL) x
    ON s.as_of_date = x.as_of_date AND s.policy_no = x.policy_no
  WHERE s.channel = 'AGENT'
)
