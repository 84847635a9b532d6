WITH lines AS (SELECT DISTINCT as_of_date, policy_no, booked_at, row_seq, branch, cob, account_name FROM ledger_entries),
flagged AS (
  SELECT *, lag(row(branch, cob, account_name)) OVER w IS DISTINCT FROM row(branch, cob, account_name) AS opens
  FROM lines WINDOW w AS (PARTITION BY as_of_date, policy_no ORDER BY booked_at, row_seq)
),
numbered AS (
  SELECT *, CAST(sum(CAST(opens AS INTEGER)) OVER (PARTITION BY as_of_date, policy_no ORDER BY booked_at, row_seq) AS INTEGER) AS version
  FROM flagged
),
versions AS (
  SELECT as_of_date, policy_no, version, branch, cob, account_name, min(booked_at) AS valid_from, count(*) AS lines
  FROM numbered GROUP BY ALL
)
SELECT as_of_date, policy_no, version, branch, cob, account_name, valid_from,
       lead(valid_from) OVER (PARTITION BY as_of_date, policy_no ORDER BY version) AS valid_to, lines
FROM versions
