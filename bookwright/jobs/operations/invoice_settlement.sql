-- uses: settled_documents, live_documents
SELECT s.* EXCLUDE (total_current_payment, total_current_converted_payment), h.delivery_type,
    k.linked_id::TEXT AS estimate_id, e.transaction_status AS estimate_status,
    coalesce(e.total_amount, 0)::DECIMAL(19, 4) AS estimate_total_amount,
    coalesce(e.total_amount * e.rate, 0)::DECIMAL(19, 4) AS estimate_total_converted_amount,
    sum(total_current_payment)::DECIMAL(19, 4) AS total_current_payment,
    sum(total_current_converted_payment)::DECIMAL(19, 4) AS total_current_converted_payment
FROM settled_documents s
JOIN live_documents h
    ON h.source_relation = s.source_relation AND h.txn_type = s.transaction_type AND h.txn_id::TEXT = s.transaction_id
LEFT JOIN txn_links k ON k.source_relation = h.source_relation AND k.txn_type = h.txn_type AND k.txn_id = h.txn_id
    AND k.linked_type = 'estimate' AND k.linked_id IS NOT NULL
LEFT JOIN live_documents e
    ON e.source_relation = k.source_relation AND e.txn_type = k.linked_type AND e.txn_id = k.linked_id
WHERE s.transaction_type = 'invoice'
GROUP BY ALL
