WITH /*segments*/,
snaps AS (SELECT DISTINCT as_of_date FROM ledger_entries),
ranked AS (SELECT as_of_date, row_number() OVER (ORDER BY as_of_date DESC) AS r FROM snaps),
sides AS (
  SELECT s.cob, s.uw_year, k.r, s.premium, s.gross_claim
  FROM scoped s JOIN ranked k ON s.as_of_date = k.as_of_date
  WHERE k.r <= 2
)
SELECT cob, uw_year,
       CAST(coalesce(sum(premium) FILTER (WHERE r = 1), 0) AS DECIMAL(30,4)) AS premium_new,
       CAST(coalesce(sum(premium) FILTER (WHERE r = 2), 0) AS DECIMAL(30,4)) AS premium_old,
       CAST(coalesce(sum(gross_claim) FILTER (WHERE r = 1), 0) AS DECIMAL(30,4)) AS claim_new,
       CAST(coalesce(sum(gross_claim) FILTER (WHERE r = 2), 0) AS DECIMAL(30,4)) AS claim_old,
       CAST(coalesce(sum(premium) FILTER (WHERE r = 1), 0) - coalesce(sum(premium) FILTER (WHERE r = 2), 0) AS DECIMAL(31,4)) AS premium_change
FROM sides
GROUP BY cob, uw_year
