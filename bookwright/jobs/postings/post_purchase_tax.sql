-- uses: post_purchases, live_documents
SELECT leg.* REPLACE (
    t.line_index::BIGINT + 10000 AS transaction_index,
    t.amount::DECIMAL(19, 4) AS amount,
    (t.amount * h.posting_rate)::DECIMAL(19, 4) AS converted_amount)
FROM tax_lines t
JOIN live_documents h USING (source_relation, txn_type, txn_id)
JOIN post_purchases leg ON leg.source_relation = h.source_relation AND leg.transaction_id = h.txn_id::TEXT
WHERE t.txn_type = 'purchase' AND t.is_deleted IS NOT TRUE
