WITH /*segments*/,
r AS (
  SELECT *, coalesce(is_fronting = 'FRONTING' AND cob IN ('LB', 'MS') AND uw_year <= 2025, false) AS restate
  FROM scoped
)
SELECT as_of_date, cob, uw_year,
       count(*) FILTER (WHERE restate) AS restated,
       CAST(sum(ri_comm) AS DOUBLE) AS ri_comm_before,
       sum(CASE WHEN restate THEN 0.00985 * CAST(ri_premium AS DOUBLE) ELSE CAST(ri_comm AS DOUBLE) END) AS ri_comm_after
FROM r
GROUP BY as_of_date, cob, uw_year
