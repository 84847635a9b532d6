WITH /*segments*/,
covers AS (
  SELECT as_of_date, insured_name, policy_no, premium, eff_date, exp_date
  FROM scoped WHERE insured_name IS NOT NULL AND exp_date >= eff_date
),
days AS (SELECT DISTINCT as_of_date, insured_name, eff_date AS day FROM covers),
totals AS (
  SELECT d.as_of_date, d.insured_name, d.day, CAST(sum(c.premium) AS DECIMAL(30,4)) AS premium, count(DISTINCT c.policy_no) AS policies
  FROM days d JOIN covers c ON c.as_of_date = d.as_of_date AND c.insured_name = d.insured_name AND d.day BETWEEN c.eff_date AND c.exp_date
  GROUP BY d.as_of_date, d.insured_name, d.day
)
SELECT as_of_date, insured_name, premium AS peak_premium, day AS peak_day, policies
FROM totals
QUALIFY row_number() OVER (PARTITION BY as_of_date, insured_name ORDER BY premium DESC, day) = 1
