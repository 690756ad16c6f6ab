-- uses: live_documents, distinct_lines
SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, l.line_index::BIGINT AS transaction_index,
    h.transaction_date, l.customer_id::TEXT AS customer_id,
    l.vendor_id::TEXT AS vendor_id, l.amount::DECIMAL(19, 4) AS amount,
    (l.amount * h.posting_rate)::DECIMAL(19, 4) AS converted_amount,
    l.account_id::TEXT AS account_id,
    l.class_id::TEXT AS class_id,
    l.department_id::TEXT AS department_id, h.created_at, h.updated_at,
    lower(l.posting_type) AS transaction_type, 'journal_entry' AS transaction_source
FROM live_documents h
JOIN distinct_lines l USING (source_relation, txn_type, txn_id)
WHERE h.txn_type = 'journal_entry' AND l.amount IS NOT NULL
