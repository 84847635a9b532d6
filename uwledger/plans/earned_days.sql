WITH /*segments*/,
fixed AS (
  SELECT s.as_of_date, s.policy_no, s.cob,
         coalesce(CAST(f.tanggal_mulai AS DATE), s.eff_date) AS eff_date,
         coalesce(CAST(f.tanggal_berakhir AS DATE), s.exp_date) AS exp_date
  FROM scoped s LEFT JOIN policy_date_fixes f ON s.policy_no = f.policy_no
)
SELECT as_of_date, policy_no, cob, eff_date, exp_date,
       CAST(exp_date - eff_date + 1 AS INTEGER) AS policy_period,
       CAST(CASE WHEN exp_date IS NOT NULL
                 THEN greatest(least(as_of_date - eff_date + 1, exp_date - eff_date + 1), 0) END AS INTEGER) AS earned_period,
       CAST(CASE WHEN exp_date IS NOT NULL
                 THEN (exp_date - eff_date + 1) - greatest(least(as_of_date - eff_date + 1, exp_date - eff_date + 1), 0) END AS INTEGER) AS unearned_period
FROM fixed
