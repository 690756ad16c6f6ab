-- uses: live_documents, settled_documents
WITH judged AS (
    SELECT h.*, s.recent_payment_date AS paid_on, paid_on - h.transaction_date AS days,
        h.balance = 0 AND days IS NOT NULL AND h.due_date IS NOT NULL AS is_settled
    FROM live_documents h
    JOIN settled_documents s ON s.source_relation = h.source_relation
        AND s.transaction_type = h.txn_type AND s.transaction_id = h.txn_id::TEXT
    WHERE h.txn_type = 'invoice' AND h.customer_id IS NOT NULL
)
SELECT source_relation, customer_id::TEXT AS customer_id, count(*) AS invoices, count(*) FILTER (is_settled) AS settled,
    count(*) FILTER (is_settled AND paid_on > due_date) AS paid_late, avg(days) FILTER (is_settled) AS avg_days_to_pay,
    median(days) FILTER (is_settled) AS median_days_to_pay,
    count(*) FILTER (balance <> 0 AND due_date < DATE '2025-01-01') AS overdue
FROM judged
GROUP BY ALL
