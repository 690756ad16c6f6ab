-- uses: live_documents, applied_payments
-- What is left of each invoice and bill at every month end from its own to the end of 2024.
WITH debt_months AS (
    SELECT source_relation, txn_type, txn_id, due_date, total_amount, currency_id, exchange_rate, rate,
        last_day(unnest(generate_series(date_trunc('month', transaction_date), DATE '2024-12-01', INTERVAL 1 MONTH)))
            AS month_end
    FROM live_documents
    WHERE txn_type IN ('invoice', 'bill') AND transaction_date IS NOT NULL AND total_amount > 0
), paid AS (
    SELECT d.*,
        sum(applied) FILTER (paid_on <= month_end AND (d.txn_type = 'invoice') = (payment_type = 'payment')) AS paid
    FROM debt_months d LEFT JOIN applied_payments USING (source_relation, txn_type, txn_id)
    GROUP BY ALL
)
SELECT *, (total_amount - coalesce(paid, 0))::DECIMAL(19, 4) AS open_amount FROM paid
