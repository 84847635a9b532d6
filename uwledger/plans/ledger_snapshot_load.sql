SELECT as_of_date,
       count(*) AS ledger_rows,
       count(DISTINCT policy_no) AS policies,
       CAST(coalesce(sum(our_premium), 0) AS DECIMAL(30,4)) AS premium_total
FROM ledger_entries
GROUP BY as_of_date
