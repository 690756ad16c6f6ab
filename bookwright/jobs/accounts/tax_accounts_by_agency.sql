-- uses: live_accounts
WITH usable AS (SELECT * FROM live_accounts WHERE active)
SELECT r.source_relation, r.tax_rate_id::TEXT AS tax_rate_id, r.tax_agency_id::TEXT AS tax_agency_id,
    coalesce(a.account_id, s.account_id, g.account_id)::TEXT AS account_id,
    CASE WHEN a.active THEN 'agency' WHEN s.active THEN 'sales_tax' WHEN g.active THEN 'global_tax' END AS matched_by
FROM tax_rates r
LEFT JOIN usable a
    ON a.source_relation = r.source_relation AND a.name = r.agency_name || ' Payable' AND a.classification = 'Liability'
LEFT JOIN usable s ON s.source_relation = r.source_relation AND s.name = 'Sales Tax Payable'
LEFT JOIN usable g ON g.source_relation = r.source_relation AND g.name = 'Global Tax Payable'
WHERE r.tax_agency_id IS NOT NULL
