-- uses: live_documents, distinct_lines
WITH summed AS (
    SELECT source_relation, txn_type, txn_id, h.vendor_id, transaction_status, transaction_date,
        coalesce(sum(amount), 0)::DECIMAL(19, 4) AS amount
    FROM live_documents h LEFT JOIN distinct_lines USING (source_relation, txn_type, txn_id)
    GROUP BY ALL
), billed AS (
    SELECT o.source_relation, o.txn_id::TEXT AS txn_id, o.vendor_id::TEXT AS vendor_id, o.transaction_status,
        o.amount AS ordered_amount, count(b.txn_id) AS bill_count,
        coalesce(sum(b.amount), 0)::DECIMAL(19, 4) AS billed_amount,
        min(b.transaction_date - o.transaction_date)::INT AS days_to_first_bill
    FROM summed o
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (line_index, synced_at) FROM txn_links WHERE linked_type = 'bill') k
        USING (source_relation, txn_type, txn_id)
    LEFT JOIN summed b ON b.source_relation = o.source_relation AND b.txn_type = 'bill' AND b.txn_id = k.linked_id
    WHERE o.txn_type = 'purchase_order'
    GROUP BY ALL
)
SELECT *,
    if(bill_count = 0, 'unbilled', ['under', 'matched', 'over'][2 + sign(billed_amount - ordered_amount)])
        AS billing_state
FROM billed
