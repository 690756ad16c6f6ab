-- uses: live_documents
-- The exact counts that approx_active_customers estimates.
WITH buying AS (
    SELECT source_relation, customer_id, date_trunc('month', transaction_date)::DATE AS month
    FROM live_documents
    WHERE txn_type IN ('invoice', 'sales_receipt') AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT source_relation, m.month AS period_first_day, count(*) FILTER (b.month = m.month) AS document_count,
    count(DISTINCT customer_id) FILTER (b.month = m.month) AS month_customers,
    count(DISTINCT customer_id) AS year_customers
FROM (SELECT DISTINCT source_relation, month FROM buying) m JOIN buying b USING (source_relation)
WHERE date_diff('month', b.month, m.month) BETWEEN 0 AND 11
GROUP BY ALL
