-- uses: live_documents, distinct_lines, live_items, control_accounts
WITH revenue AS (
    SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, l.line_index::BIGINT AS transaction_index,
        h.transaction_date, h.customer_id::TEXT AS customer_id,
        NULL::TEXT AS vendor_id, (-l.amount)::DECIMAL(19, 4) AS amount,
        ((-l.amount) * h.posting_rate)::DECIMAL(19, 4) AS converted_amount,
        coalesce(l.sales_item_account_id, i.income_account_id, i.expense_account_id)::TEXT AS account_id,
        coalesce(l.sales_item_class_id, l.discount_class_id, h.class_id)::TEXT AS class_id,
        h.department_id::TEXT AS department_id, h.created_at, h.updated_at,
        'credit' AS transaction_type, 'credit_memo' AS transaction_source
    FROM live_documents h
    JOIN distinct_lines l USING (source_relation, txn_type, txn_id)
    LEFT JOIN live_items i ON i.source_relation = h.source_relation AND i.item_id = l.sales_item_item_id
    WHERE h.txn_type = 'credit_memo'
        AND coalesce(l.discount_account_id, l.sales_item_account_id, l.sales_item_item_id) IS NOT NULL
)
SELECT * FROM revenue
UNION ALL
SELECT leg.* REPLACE (c.account_id AS account_id, 'debit' AS transaction_type)
FROM revenue leg
JOIN live_documents h
    ON h.source_relation = leg.source_relation AND h.txn_type = 'credit_memo' AND h.txn_id::TEXT = leg.transaction_id
LEFT JOIN control_accounts c
    ON c.source_relation = h.source_relation AND c.role = 'receivable' AND c.currency_id = h.currency_id
