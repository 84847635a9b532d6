-- Shared CTEs: the typed study, ratios per spelling, and ratios per key.
typed AS (
  WITH cells AS (
    SELECT sheet_row,
           nullif(trim(uw_year, ' ' || chr(9) || chr(13) || chr(10)), '') AS uw_year,
           nullif(trim(marketing_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS marketing_name,
           nullif(trim(account_name, ' ' || chr(9) || chr(13) || chr(10)), '') AS account_name,
           nullif(trim(cob, ' ' || chr(9) || chr(13) || chr(10)), '') AS cob,
           nullif(trim(is_group, ' ' || chr(9) || chr(13) || chr(10)), '') AS is_group,
           nullif(trim(pckg_desc, ' ' || chr(9) || chr(13) || chr(10)), '') AS pckg_desc,
           nullif(trim(ovr_idr, ' ' || chr(9) || chr(13) || chr(10)), '') AS ovr_idr,
           nullif(trim(gross_ep, ' ' || chr(9) || chr(13) || chr(10)), '') AS gross_ep
    FROM prior_study
  ),
  nums AS (
    SELECT *,
           CASE WHEN regexp_full_match(uw_year, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(uw_year AS DOUBLE) END AS year_num,
           CASE WHEN regexp_full_match(ovr_idr, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(ovr_idr AS DOUBLE) END AS ovr_num,
           CASE WHEN regexp_full_match(gross_ep, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(gross_ep AS DOUBLE) END AS gep_num
    FROM cells
  )
  SELECT sheet_row,
         CASE WHEN year_num = floor(year_num) THEN CAST(year_num AS INTEGER) END AS uw_year,
         marketing_name, account_name, cob, is_group, pckg_desc,
         ovr_num AS ovr_idr, gep_num AS gross_ep
  FROM nums
),
per_spelling AS (
  SELECT uw_year,
         CASE WHEN marketing_name = 'Kalvoran Group' THEN 'Kalvoran Group'
              WHEN marketing_name <> 'Kalvoran Group' THEN account_name END AS source,
         cob, is_group,
         CASE WHEN marketing_name = 'Kalvoran Group' THEN pckg_desc END AS pckg_desc,
         coalesce(sum(ovr_idr), 0) AS ovr, sum(gross_ep) AS gep
  FROM typed
  GROUP BY ALL
),
ratios AS (
  SELECT uw_year, upper(trim(source, ' ' || chr(9) || chr(13) || chr(10))) AS sob_group, cob, is_group, pckg_desc,
         max(CASE WHEN gep <> 0 THEN ovr / gep END) AS override_ratio
  FROM per_spelling
  GROUP BY ALL
)
