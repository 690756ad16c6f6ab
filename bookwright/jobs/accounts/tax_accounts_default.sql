-- uses: live_accounts
SELECT source_relation, s.account_id::TEXT AS sales_tax_account_id, g.account_id::TEXT AS global_tax_account_id,
    coalesce(s.account_id, g.account_id)::TEXT AS account_id
FROM (SELECT * FROM live_accounts WHERE active AND name = 'Sales Tax Payable') s
FULL JOIN (SELECT * FROM live_accounts WHERE active AND name = 'Global Tax Payable') g USING (source_relation)
