WITH /*segments*/, /*ratios*/,
matched AS (
  SELECT s.as_of_date, s.pckg_desc, r.override_ratio
  FROM scoped s
  LEFT JOIN ratios r
    ON s.uw_year IS NOT DISTINCT FROM r.uw_year
   AND s.sob_group IS NOT DISTINCT FROM r.sob_group
   AND s.cob IS NOT DISTINCT FROM r.cob
   AND s.is_group IS NOT DISTINCT FROM r.is_group
   AND s.pckg_desc IS NOT DISTINCT FROM r.pckg_desc
)
SELECT b.as_of_date, b.segments, a.rows_after_join, a.with_ratio, a.with_ratio_null_package, a.without_ratio
FROM (SELECT as_of_date, count(*) AS segments FROM scoped GROUP BY as_of_date) b
FULL JOIN (
  SELECT as_of_date,
         count(*) AS rows_after_join,
         count(*) FILTER (WHERE override_ratio IS NOT NULL) AS with_ratio,
         count(*) FILTER (WHERE override_ratio IS NOT NULL AND pckg_desc IS NULL) AS with_ratio_null_package,
         count(*) FILTER (WHERE override_ratio IS NULL) AS without_ratio
  FROM matched GROUP BY as_of_date
) a ON a.as_of_date = b.as_of_date
