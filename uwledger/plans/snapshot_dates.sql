SELECT as_of_date, count(*) AS ledger_rows, max(loaded_at) AS last_loaded_at
FROM ledger_entries
GROUP BY as_of_date
