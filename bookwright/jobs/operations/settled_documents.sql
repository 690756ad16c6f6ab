-- uses: live_documents, distinct_lines
WITH paid AS (
    SELECT k.source_relation, k.txn_type, k.txn_id, min(p.transaction_date) AS first_day,
        max(p.transaction_date) AS last_day, sum(l.amount) AS plain, sum(round(l.amount * p.rate, 4)) AS converted
    FROM txn_links k
    JOIN live_documents p
        ON p.source_relation = k.source_relation AND p.txn_type = k.linked_type AND p.txn_id = k.linked_id
    LEFT JOIN distinct_lines l ON l.source_relation = p.source_relation AND l.txn_type = p.txn_type
        AND l.txn_id = p.txn_id AND l.linked_type = k.txn_type AND l.linked_id = k.txn_id
    WHERE k.linked_type = CASE k.txn_type WHEN 'invoice' THEN 'payment' WHEN 'bill' THEN 'bill_payment' END
    GROUP BY ALL
)
SELECT txn_type AS transaction_type, txn_id::TEXT AS transaction_id, source_relation, doc_number,
    total_amount::DECIMAL(19, 4) AS total_amount, (total_amount * rate)::DECIMAL(19, 4) AS total_converted_amount,
    balance::DECIMAL(19, 4) AS current_balance, due_date, first_day AS initial_payment_date,
    last_day AS recent_payment_date, coalesce(plain, 0)::DECIMAL(19, 4) AS total_current_payment,
    coalesce(converted, 0)::DECIMAL(19, 4) AS total_current_converted_payment
FROM live_documents LEFT JOIN paid USING (source_relation, txn_type, txn_id)
