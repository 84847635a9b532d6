WITH per_line AS (
  SELECT as_of_date, policy_no, row_seq, count(*) AS n, sum(coalesce(our_premium, 0)) AS p_all,
         max(coalesce(our_premium, 0)) AS p_one
  FROM ledger_entries
  GROUP BY as_of_date, policy_no, row_seq
)
SELECT as_of_date, policy_no,
       count(*) AS resent_lines,
       CAST(sum(n - 1) AS BIGINT) AS extra_rows,
       CAST(sum(p_all - p_one) AS DECIMAL(30,4)) AS extra_premium
FROM per_line
WHERE n > 1
GROUP BY as_of_date, policy_no
