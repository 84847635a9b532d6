-- Shared CTEs: ledger lines with their segment keys, segments (every
-- segment of the roll-up), scoped (in-scope segments with year, month,
-- channel and term class), fixes_m (register rows per policy), xol_claims
-- and recovery (excess-of-loss claims and recoveries).
lines AS (
  SELECT
    row_seq, as_of_date, policy_no,
    upper(trim(insured_name, ' ' || chr(9) || chr(13) || chr(10))) AS insured_name,
    account_name, account_name_proxy, reclass_tob,
    CASE WHEN marketing_name = 'Kalvoran Group' THEN 'KALVORAN GROUP'
         WHEN marketing_name <> 'Kalvoran Group'
           THEN upper(trim(account_name_proxy, ' ' || chr(9) || chr(13) || chr(10)))
    END AS sob_group,
    cob, lob, tob, branch, is_fronting, is_group,
    CASE WHEN cob = 'EA' AND (contains(lob, 'CONSTRUCTION PLANT') OR contains(lob, 'HEAVY EQUIPMENT')) THEN 'CPM HE'
         WHEN cob = 'EA' THEN 'NON HE'
         ELSE 'other COB (non EA)'
    END AS equipment_class,
    CASE WHEN marketing_name = 'Kalvoran Group' THEN pckg_desc END AS pckg_desc,
    marketing_group, eff_date, exp_date,
    our_premium, our_discount, our_commission,
    coalesce(premium_fac, 0) + coalesce(premium_treaty, 0) AS ri_premium,
    coalesce(comm_fac, 0) + coalesce(comm_ri, 0) AS ri_comm,
    coalesce(claim_os, 0) - coalesce(claim_paid, 0) - coalesce(claim_salvage, 0) - coalesce(claim_vatx, 0) AS gross_claim,
    coalesce(claim_os_ri, 0) - coalesce(claim_paid_ri, 0) - coalesce(claim_salvage_ri, 0) AS ri_claim
  FROM ledger_entries
),
segments AS (
  SELECT
    as_of_date, policy_no, insured_name, account_name, account_name_proxy, reclass_tob, sob_group,
    cob, lob, tob, branch, is_fronting, is_group, equipment_class, pckg_desc,
    CAST(coalesce(sum(our_premium), 0) AS DECIMAL(30,4)) AS premium,
    CAST(coalesce(sum(our_discount), 0) AS DECIMAL(30,4)) AS discount,
    CAST(coalesce(sum(our_commission), 0) AS DECIMAL(30,4)) AS commission,
    CAST(coalesce(sum(ri_premium), 0) AS DECIMAL(30,4)) AS ri_premium,
    CAST(coalesce(sum(ri_comm), 0) AS DECIMAL(30,4)) AS ri_comm,
    CAST(coalesce(sum(gross_claim), 0) AS DECIMAL(30,4)) AS gross_claim,
    CAST(coalesce(sum(ri_claim), 0) AS DECIMAL(30,4)) AS ri_claim,
    arg_max_null(marketing_group, row_seq) AS marketing_group,
    min(eff_date) AS eff_date,
    max(exp_date) AS exp_date
  FROM lines
  GROUP BY as_of_date, policy_no, insured_name, account_name, account_name_proxy, reclass_tob, sob_group,
           cob, lob, tob, branch, is_fronting, is_group, equipment_class, pckg_desc
),
scoped AS (
  SELECT
    *,
    row_number() OVER () AS seg_id,
    CAST(year(eff_date) AS INTEGER) AS uw_year,
    CAST(month(eff_date) AS INTEGER) AS uw_month,
    CASE WHEN marketing_group = 'Partnership' THEN 'PARTNERSHIP' ELSE reclass_tob END AS channel,
    CASE WHEN (CASE WHEN DATE '2024-02-29' BETWEEN eff_date AND exp_date
                    THEN exp_date - eff_date + 1 > 367
                    ELSE exp_date - eff_date + 1 > 366 END)
         THEN 'LT' ELSE 'ST' END AS term_class
  FROM segments
  WHERE year(eff_date) >= 2022 AND eff_date <= as_of_date AND premium >= 1
),
fixes_m AS (
  SELECT policy_no, count(*) AS m FROM policy_date_fixes GROUP BY policy_no
),
xol_claims AS (
  SELECT as_of_date, policy_no, insured_name,
         CAST(sum(gross_claim) AS DECIMAL(30,4)) AS gross_claim,
         CAST(sum(ri_claim) AS DECIMAL(30,4)) AS ri_claim,
         CAST(sum(gross_claim) - sum(ri_claim) AS DECIMAL(30,4)) AS net_claim
  FROM scoped
  WHERE policy_no IN (SELECT policy_no FROM xol_terms)
  GROUP BY as_of_date, policy_no, insured_name
),
recovery AS (
  SELECT c.as_of_date, c.policy_no, c.insured_name,
         CASE t.kind WHEN 'cap' THEN least(CAST(c.net_claim AS DOUBLE), t.retention)
                     WHEN 'share' THEN t.share * t.retention
                     ELSE 0.0 END AS retained,
         CAST(c.gross_claim - c.ri_claim AS DOUBLE)
           - CASE t.kind WHEN 'cap' THEN least(CAST(c.net_claim AS DOUBLE), t.retention)
                         WHEN 'share' THEN t.share * t.retention
                         ELSE 0.0 END AS xol_amount
  FROM xol_claims c LEFT JOIN xol_terms t ON c.policy_no = t.policy_no
)
