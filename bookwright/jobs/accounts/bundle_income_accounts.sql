-- uses: live_items, live_accounts
SELECT DISTINCT b.source_relation, b.bundle_id::TEXT AS bundle_id,
    coalesce(i.parent_income_account_id, i.income_account_id)::TEXT AS account_id
FROM bundle_items b
JOIN live_items i USING (source_relation, item_id)
JOIN live_accounts a ON a.source_relation = b.source_relation AND a.account_id = i.income_account_id
WHERE a.account_sub_type = 'SalesOfProductIncome'
