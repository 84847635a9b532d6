WITH /*segments*/,
years AS (SELECT CAST(range AS INTEGER) AS y FROM range(2022, 2031)),
parts AS (
  SELECT s.as_of_date, s.cob, CAST(y.y AS VARCHAR) AS period,
         greatest(0, least(s.exp_date, make_date(y.y, 12, 31)) - greatest(s.eff_date, make_date(y.y, 1, 1)) + 1) AS days
  FROM scoped s, years y
  WHERE s.exp_date IS NOT NULL AND y.y <> year(s.as_of_date)
  UNION ALL
  SELECT s.as_of_date, s.cob, CAST(y.y AS VARCHAR) || '_1',
         greatest(0, least(s.exp_date, s.as_of_date) - greatest(s.eff_date, make_date(y.y, 1, 1)) + 1)
  FROM scoped s, years y
  WHERE s.exp_date IS NOT NULL AND y.y = year(s.as_of_date)
  UNION ALL
  SELECT s.as_of_date, s.cob, CAST(y.y AS VARCHAR) || '_2',
         greatest(0, least(s.exp_date, make_date(y.y, 12, 31)) - greatest(s.eff_date, s.as_of_date + 1) + 1)
  FROM scoped s, years y
  WHERE s.exp_date IS NOT NULL AND y.y = year(s.as_of_date)
)
SELECT as_of_date, cob, period,
       CAST(sum(days) AS BIGINT) AS days,
       count(*) FILTER (WHERE days > 0) AS segments
FROM parts
GROUP BY as_of_date, cob, period
