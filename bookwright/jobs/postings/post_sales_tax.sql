-- uses: live_documents, tax_accounts_by_agency, control_accounts
WITH tax AS (
    SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, 10000 + t.line_index::BIGINT AS transaction_index,
        h.transaction_date, h.customer_id::TEXT AS customer_id,
        NULL::TEXT AS vendor_id, t.amount::DECIMAL(19, 4) AS amount,
        (t.amount * h.posting_rate)::DECIMAL(19, 4) AS converted_amount,
        a.account_id::TEXT AS account_id,
        if(h.txn_type = 'invoice', h.class_id, NULL)::TEXT AS class_id,
        h.department_id::TEXT AS department_id, h.created_at, h.updated_at,
        if(h.txn_type = 'refund_receipt', 'debit', 'credit') AS transaction_type, h.txn_type AS transaction_source
    FROM live_documents h
    JOIN tax_lines t USING (source_relation, txn_type, txn_id)
    LEFT JOIN tax_accounts_by_agency a ON a.source_relation = h.source_relation AND a.tax_rate_id = t.tax_rate_id::TEXT
    WHERE h.txn_type IN ('invoice', 'sales_receipt', 'refund_receipt') AND t.is_deleted IS NOT TRUE
)
SELECT * FROM tax
UNION ALL
SELECT leg.* REPLACE (
    if(h.txn_type = 'invoice', c.account_id, h.deposit_to_account_id::TEXT) AS account_id,
    if(leg.transaction_type = 'debit', 'credit', 'debit') AS transaction_type)
FROM tax leg
JOIN live_documents h ON h.source_relation = leg.source_relation
    AND h.txn_type = leg.transaction_source AND h.txn_id::TEXT = leg.transaction_id
LEFT JOIN control_accounts c ON c.source_relation = h.source_relation
    AND c.role = if(h.txn_type = 'invoice', 'receivable', NULL) AND c.currency_id = h.currency_id
