-- uses: live_documents, distinct_lines
-- The lines of live payments, keyed by the document that they name.
SELECT source_relation, l.linked_type AS txn_type, l.linked_id AS txn_id, p.txn_type AS payment_type,
    p.transaction_date AS paid_on, p.posting_rate AS paid_rate, l.amount AS applied,
    (p.exchange_rate IS NOT NULL OR p.currency_id = 'USD') IS TRUE AS paid_at_known_rate
FROM distinct_lines l JOIN live_documents p USING (source_relation, txn_type, txn_id)
WHERE p.txn_type IN ('payment', 'bill_payment')
