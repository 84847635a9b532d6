WITH /*segments*/, /*agent*/,
sel AS (SELECT as_of_date, branch AS k, cob, (premium - discount) * w AS gwp FROM weighted WHERE uw_year = 2025),
cells AS (SELECT as_of_date, k, cob, sum(gwp) AS gwp FROM sel GROUP BY ALL),
row_keys AS (SELECT DISTINCT as_of_date, k FROM sel),
classes AS (SELECT DISTINCT as_of_date, cob FROM sel),
totals AS (SELECT as_of_date, k, sum(gwp) AS total FROM cells GROUP BY ALL)
SELECT r.as_of_date, r.k AS branch, c.cob,
       CAST(coalesce(x.gwp, 0) AS DOUBLE) AS gwp,
       CAST(t.total AS DOUBLE) AS total
FROM row_keys r
JOIN classes c ON r.as_of_date = c.as_of_date
LEFT JOIN cells x ON x.as_of_date = r.as_of_date AND x.k IS NOT DISTINCT FROM r.k AND x.cob = c.cob
LEFT JOIN totals t ON t.as_of_date = r.as_of_date AND t.k IS NOT DISTINCT FROM r.k
