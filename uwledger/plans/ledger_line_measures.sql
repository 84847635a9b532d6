SELECT row_seq,
       CAST(coalesce(claim_os, 0) - coalesce(claim_paid, 0) - coalesce(claim_salvage, 0) - coalesce(claim_vatx, 0) AS DECIMAL(24,4)) AS gross_claim,
       CAST(coalesce(claim_os_ri, 0) - coalesce(claim_paid_ri, 0) - coalesce(claim_salvage_ri, 0) AS DECIMAL(24,4)) AS ri_claim,
       CAST(coalesce(premium_fac, 0) + coalesce(premium_treaty, 0) AS DECIMAL(24,4)) AS ri_premium,
       CAST(coalesce(comm_fac, 0) + coalesce(comm_ri, 0) AS DECIMAL(24,4)) AS ri_comm
FROM ledger_entries
