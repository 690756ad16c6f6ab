-- uses: current_headers, live_documents, distinct_lines
WITH pointers(source_relation, reference_kind, target_type, target_id) AS (
    SELECT source_relation, 'customer', 'party customer', customer_id FROM live_documents
    UNION ALL SELECT source_relation, 'vendor', 'party vendor', vendor_id FROM live_documents
    UNION ALL SELECT source_relation, 'department', 'party department', department_id FROM live_documents
    UNION ALL SELECT source_relation, 'header', 'document ' || txn_type, txn_id FROM distinct_lines
    UNION ALL SELECT source_relation, 'link', 'document ' || linked_type, linked_id FROM txn_links
    UNION ALL
    SELECT source_relation, 'item', 'item', coalesce(sales_item_item_id, item_id, item_expense_item_id)
    FROM distinct_lines
    UNION ALL
    SELECT source_relation, 'account', 'account',
        coalesce(account_id, sales_item_account_id, account_expense_account_id, deposit_account_id, discount_account_id)
    FROM distinct_lines
), targets(source_relation, target_type, target_id, gone) AS (
    SELECT source_relation, 'party ' || party_type, party_id, is_deleted IS TRUE FROM parties
    UNION ALL SELECT source_relation, 'document ' || txn_type, txn_id, is_deleted IS TRUE FROM current_headers
    UNION ALL SELECT source_relation, 'item', item_id, is_deleted IS TRUE FROM products
    UNION ALL SELECT source_relation, 'account', account_id, is_deleted IS TRUE FROM accounts
)
SELECT source_relation, reference_kind, count(*) AS checked, count(*) FILTER (gone IS NULL) AS missing,
    count(*) FILTER (gone) AS deleted
FROM pointers LEFT JOIN targets USING (source_relation, target_type, target_id)
WHERE target_type IS NOT NULL AND target_id IS NOT NULL
GROUP BY ALL
