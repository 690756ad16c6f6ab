-- uses: vendor_document_lines, journal_deposit_lines, sales_document_lines, classify_accounts, stage_parties
SELECT l.*, a.account_name, a.account_sub_type, a.account_number, a.parent_account_number,
    d.fully_qualified_name AS department_name, c.fully_qualified_name AS customer_name, c.website AS customer_website,
    v.display_name AS vendor_name
FROM (
    SELECT 'sales' AS transaction_source, * FROM sales_document_lines
    UNION ALL BY NAME SELECT 'expense' AS transaction_source, * FROM vendor_document_lines
    UNION ALL BY NAME SELECT 'expense' AS transaction_source, * FROM journal_deposit_lines
) l
JOIN classify_accounts a USING (source_relation, account_id)
LEFT JOIN stage_parties d
    ON d.source_relation = l.source_relation AND d.party_type = 'department' AND d.party_id = l.department_id
LEFT JOIN stage_parties c
    ON c.source_relation = l.source_relation AND c.party_type = 'customer' AND c.party_id = l.customer_id
LEFT JOIN stage_parties v
    ON v.source_relation = l.source_relation AND v.party_type = 'vendor' AND v.party_id = l.vendor_id
WHERE (transaction_source = 'sales' AND a.account_type = 'Income')
    OR (transaction_source = 'expense' AND a.account_class = 'Expense')
