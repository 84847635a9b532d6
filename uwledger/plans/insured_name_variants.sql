WITH named AS (
  SELECT upper(trim(insured_name, ' ' || chr(9) || chr(13) || chr(10))) AS name, insured_name, policy_no
  FROM ledger_entries
  WHERE insured_name IS NOT NULL
)
SELECT name AS insured_name,
       count(DISTINCT insured_name) AS spellings,
       count(*) AS lines,
       count(DISTINCT policy_no) AS policies
FROM named
GROUP BY name
HAVING count(DISTINCT insured_name) >= 2
