SELECT policy_no,
       count(*) AS listings,
       count(DISTINCT coalesce(CAST(CAST(tanggal_mulai AS DATE) AS VARCHAR), 'none') || '/' ||
                      coalesce(CAST(CAST(tanggal_berakhir AS DATE) AS VARCHAR), 'none')) AS distinct_versions,
       policy_no IN (SELECT policy_no FROM ledger_entries) AS in_ledger
FROM policy_date_fixes
GROUP BY policy_no
HAVING count(*) >= 2
