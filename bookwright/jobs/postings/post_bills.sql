-- uses: live_documents, distinct_lines, live_items
SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, l.line_index::BIGINT AS transaction_index,
    h.transaction_date, coalesce(l.account_expense_customer_id, l.item_expense_customer_id)::TEXT AS customer_id,
    h.vendor_id::TEXT AS vendor_id, l.amount::DECIMAL(19, 4) AS amount,
    (l.amount * h.posting_rate)::DECIMAL(19, 4) AS converted_amount,
    unnest([
        coalesce(l.account_expense_account_id, i.asset_account_id, i.expense_account_id,
            i.parent_expense_account_id, i.parent_income_account_id, i.income_account_id),
        h.payable_account_id
    ])::TEXT AS account_id,
    coalesce(l.item_expense_class_id, l.account_expense_class_id)::TEXT AS class_id,
    h.department_id::TEXT AS department_id, h.created_at, h.updated_at,
    unnest(['debit', 'credit']) AS transaction_type, 'bill' AS transaction_source
FROM live_documents h
JOIN distinct_lines l USING (source_relation, txn_type, txn_id)
LEFT JOIN live_items i ON i.source_relation = h.source_relation AND i.item_id = l.item_expense_item_id
WHERE h.txn_type = 'bill'
