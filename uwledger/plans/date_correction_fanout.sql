WITH /*segments*/
SELECT s.as_of_date,
       count(DISTINCT s.seg_id) AS segments_in,
       count(*) AS rows_out,
       count(DISTINCT s.seg_id) FILTER (WHERE f.policy_no IS NOT NULL) AS corrected,
       count(*) FILTER (WHERE f.tanggal_mulai IS NOT NULL AND CAST(f.tanggal_mulai AS DATE) <> s.eff_date) AS start_changed
FROM scoped s LEFT JOIN policy_date_fixes f ON s.policy_no = f.policy_no
GROUP BY s.as_of_date
