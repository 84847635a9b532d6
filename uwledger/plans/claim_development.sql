WITH RECURSIVE /*segments*/,
booked AS (
  SELECT l.as_of_date, l.cob, s.uw_year, l.gross_claim AS claim,
         greatest(0, year(l.as_of_date) - s.uw_year - (
           SELECT count(*) FROM range(1, 200) r(n)
           WHERE l.as_of_date - to_years(CAST(n AS INTEGER)) >= CAST(e.booked_at AS DATE)
         )) AS dev_year
  FROM (SELECT *, row_number() OVER (ORDER BY row_seq, as_of_date, policy_no) AS n FROM lines) l
  JOIN (SELECT row_seq, booked_at, row_number() OVER (ORDER BY row_seq, as_of_date, policy_no) AS n FROM ledger_entries) e USING (n)
  JOIN scoped s
    ON l.as_of_date = s.as_of_date AND l.policy_no = s.policy_no AND l.cob = s.cob AND l.tob = s.tob
   AND l.branch = s.branch AND l.account_name = s.account_name AND l.is_group = s.is_group
   AND l.equipment_class = s.equipment_class
   AND l.insured_name IS NOT DISTINCT FROM s.insured_name
   AND l.account_name_proxy IS NOT DISTINCT FROM s.account_name_proxy
   AND l.reclass_tob IS NOT DISTINCT FROM s.reclass_tob
   AND l.sob_group IS NOT DISTINCT FROM s.sob_group
   AND l.lob IS NOT DISTINCT FROM s.lob
   AND l.is_fronting IS NOT DISTINCT FROM s.is_fronting
   AND l.pckg_desc IS NOT DISTINCT FROM s.pckg_desc
),
cells AS (
  SELECT c.as_of_date, c.cob, CAST(u.y AS INTEGER) AS uw_year, CAST(d.d AS INTEGER) AS dev_year,
         year(c.as_of_date) AS val_year,
         coalesce((SELECT sum(claim) FROM booked b
                   WHERE b.as_of_date = c.as_of_date AND b.cob = c.cob AND b.uw_year = u.y AND b.dev_year <= d.d), 0) AS claim
  FROM (SELECT DISTINCT as_of_date, cob FROM scoped) c, range(2022, 2100) u(y), range(0, 100) d(d)
  WHERE u.y <= year(c.as_of_date) AND d.d <= year(c.as_of_date) - 2022
),
factors AS (
  SELECT b.as_of_date, b.cob, b.dev_year,
         CASE WHEN sum(a.claim) = 0 THEN 1.0 ELSE CAST(sum(b.claim) AS DOUBLE) / CAST(sum(a.claim) AS DOUBLE) END AS factor
  FROM cells a JOIN cells b
    ON a.as_of_date = b.as_of_date AND a.cob = b.cob AND a.uw_year = b.uw_year AND a.dev_year + 1 = b.dev_year
  WHERE b.uw_year <= b.val_year - b.dev_year
  GROUP BY b.as_of_date, b.cob, b.dev_year
),
projection AS (
  SELECT as_of_date, cob, uw_year, dev_year, val_year, CAST(claim AS DOUBLE) AS claim
  FROM cells WHERE dev_year = val_year - uw_year
  UNION ALL
  SELECT p.as_of_date, p.cob, p.uw_year, f.dev_year, p.val_year, p.claim * f.factor
  FROM projection p JOIN factors f ON p.as_of_date = f.as_of_date AND p.cob = f.cob AND f.dev_year = p.dev_year + 1
)
SELECT as_of_date, cob, uw_year, dev_year, CAST(claim AS DOUBLE) AS claim, false AS projected
FROM cells WHERE dev_year <= val_year - uw_year
UNION ALL
SELECT as_of_date, cob, uw_year, dev_year, claim, true FROM projection WHERE dev_year > val_year - uw_year
