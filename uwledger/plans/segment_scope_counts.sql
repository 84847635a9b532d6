WITH /*segments*/,
flagged AS (
  SELECT *, coalesce(year(eff_date) >= 2022 AND eff_date <= as_of_date AND premium >= 1, false) AS ok
  FROM segments
)
SELECT as_of_date,
       count(*) AS segments,
       count(*) FILTER (WHERE ok) AS in_scope,
       CAST(coalesce(sum(premium) FILTER (WHERE ok), 0) AS DECIMAL(30,4)) AS in_scope_premium,
       CAST(coalesce(sum(gross_claim) FILTER (WHERE NOT ok), 0) AS DECIMAL(30,4)) AS dropped_gross_claim
FROM flagged
GROUP BY as_of_date
