-- uses: live_documents
WITH invoiced AS (
    SELECT source_relation, linked_type AS txn_type, linked_id AS txn_id, 1 AS found, transaction_date AS invoiced_on
    FROM txn_links k JOIN live_documents USING (source_relation, txn_type, txn_id)
    WHERE k.txn_type = 'invoice'
), offers AS (
    SELECT source_relation, txn_id, transaction_date, coalesce(round(total_amount * rate, 4), 0) AS worth,
        count(found) > 0 AS is_won, min(invoiced_on - transaction_date) AS days
    FROM live_documents LEFT JOIN invoiced USING (source_relation, txn_type, txn_id)
    WHERE txn_type = 'estimate' AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT source_relation, date_trunc('quarter', transaction_date)::DATE AS quarter_start, count(*) AS estimates,
    count(*) FILTER (is_won) AS won, sum(worth)::DECIMAL(19, 4) AS estimated_amount,
    sum(if(is_won, worth, 0))::DECIMAL(19, 4) AS won_amount, avg(days) AS avg_days_to_invoice,
    avg(is_won::INT) AS win_rate
FROM offers
GROUP BY ALL
