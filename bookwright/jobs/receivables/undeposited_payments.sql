-- uses: live_documents, distinct_lines, live_accounts
WITH banked AS (
    SELECT source_relation, linked_type AS txn_type, linked_id AS txn_id, sum(amount) AS amount
    FROM distinct_lines l JOIN live_documents USING (source_relation, txn_type, txn_id)
    WHERE l.txn_type = 'deposit'
    GROUP BY ALL
)
SELECT p.source_relation, txn_id::TEXT AS txn_id, customer_id::TEXT AS customer_id, transaction_date, p.currency_id,
    total_amount::DECIMAL(19, 4) AS total_amount,
    (total_amount - coalesce(banked.amount, 0))::DECIMAL(19, 4) AS undeposited_amount,
    (DATE '2025-01-01' - transaction_date)::INT AS days_held
FROM live_documents p
LEFT JOIN banked USING (source_relation, txn_type, txn_id)
JOIN live_accounts a ON a.source_relation = p.source_relation AND a.account_id = p.deposit_to_account_id
WHERE txn_type = 'payment' AND a.account_sub_type = 'UndepositedFunds' AND undeposited_amount > 0
