-- uses: live_documents, tax_accounts_by_agency
SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, 10000 + t.line_index::BIGINT AS transaction_index,
    h.transaction_date, NULL::TEXT AS customer_id,
    NULL::TEXT AS vendor_id, t.amount::DECIMAL(19, 4) AS amount,
    (t.amount * h.posting_rate)::DECIMAL(19, 4) AS converted_amount,
    a.account_id::TEXT AS account_id,
    NULL::TEXT AS class_id,
    NULL::TEXT AS department_id, h.created_at, h.updated_at,
    NULL::TEXT AS transaction_type, 'journal_entry' AS transaction_source
FROM live_documents h
JOIN tax_lines t USING (source_relation, txn_type, txn_id)
LEFT JOIN tax_accounts_by_agency a ON a.source_relation = h.source_relation AND a.tax_rate_id = t.tax_rate_id::TEXT
WHERE h.txn_type = 'journal_entry' AND t.is_deleted IS NOT TRUE AND t.amount IS NOT NULL
