-- uses: live_documents, distinct_lines, live_items
SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, l.line_index::BIGINT AS transaction_index,
    h.transaction_date, h.customer_id::TEXT AS customer_id,
    NULL::TEXT AS vendor_id, l.amount::DECIMAL(19, 4) AS amount,
    (l.amount * h.posting_rate)::DECIMAL(19, 4) AS converted_amount,
    unnest([
        coalesce(l.discount_account_id, l.sales_item_account_id, i.parent_income_account_id, i.income_account_id),
        h.deposit_to_account_id
    ])::TEXT AS account_id,
    coalesce(l.sales_item_class_id, l.discount_class_id, h.class_id)::TEXT AS class_id,
    h.department_id::TEXT AS department_id, h.created_at, h.updated_at,
    unnest(['debit', 'credit']) AS transaction_type, 'refund_receipt' AS transaction_source
FROM live_documents h
JOIN distinct_lines l USING (source_relation, txn_type, txn_id)
LEFT JOIN live_items i ON i.source_relation = h.source_relation AND i.item_id = l.sales_item_item_id
WHERE h.txn_type = 'refund_receipt'
    AND coalesce(l.discount_account_id, l.sales_item_account_id, l.sales_item_item_id) IS NOT NULL
