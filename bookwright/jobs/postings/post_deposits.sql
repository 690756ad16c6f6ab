-- uses: live_documents, distinct_lines, control_accounts
SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, l.line_index::BIGINT AS transaction_index,
    h.transaction_date, l.deposit_customer_id::TEXT AS customer_id,
    NULL::TEXT AS vendor_id, l.amount::DECIMAL(19, 4) AS amount,
    (l.amount * h.posting_rate)::DECIMAL(19, 4) AS converted_amount,
    unnest([
        h.account_id,
        coalesce(l.deposit_account_id, c.account_id::BIGINT)
    ])::TEXT AS account_id,
    l.deposit_class_id::TEXT AS class_id,
    h.department_id::TEXT AS department_id, h.created_at, h.updated_at,
    unnest(['debit', 'credit']) AS transaction_type, 'deposit' AS transaction_source
FROM live_documents h
JOIN distinct_lines l USING (source_relation, txn_type, txn_id)
LEFT JOIN control_accounts c
    ON c.source_relation = h.source_relation AND c.role = 'undeposited'
WHERE h.txn_type = 'deposit'
