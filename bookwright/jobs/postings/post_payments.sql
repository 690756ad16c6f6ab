-- uses: live_documents, control_accounts
WITH received AS (
    SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, 0::BIGINT AS transaction_index,
        h.transaction_date, h.customer_id::TEXT AS customer_id,
        NULL::TEXT AS vendor_id, h.total_amount::DECIMAL(19, 4) AS amount,
        (h.total_amount * h.posting_rate)::DECIMAL(19, 4) AS converted_amount,
        h.deposit_to_account_id::TEXT AS account_id,
        NULL::TEXT AS class_id,
        NULL::TEXT AS department_id, h.created_at, h.updated_at,
        'debit' AS transaction_type, 'payment' AS transaction_source
    FROM live_documents h
    WHERE h.txn_type = 'payment'
)
SELECT * FROM received
UNION ALL
SELECT leg.* REPLACE (coalesce(h.receivable_account_id::TEXT, c.account_id) AS account_id, 'credit' AS transaction_type)
FROM received leg
JOIN live_documents h
    ON h.source_relation = leg.source_relation AND h.txn_type = 'payment' AND h.txn_id::TEXT = leg.transaction_id
LEFT JOIN control_accounts c
    ON c.source_relation = h.source_relation AND c.role = 'receivable' AND c.currency_id = h.currency_id
