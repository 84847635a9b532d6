WITH lags AS (
  SELECT CAST(date_trunc('month', booked_at) AS DATE) AS booked_month,
         CAST(floor(date_diff('microsecond', booked_at, loaded_at) / 3600000000.0) AS BIGINT) AS lag
  FROM ledger_entries
)
SELECT booked_month, count(*) AS lines, count(*) FILTER (WHERE lag >= 72) AS late_lines, max(lag) AS max_lag_hours
FROM lags
GROUP BY booked_month
