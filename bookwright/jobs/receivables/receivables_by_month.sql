-- uses: live_documents, applied_payments
WITH invoice_months AS (
    SELECT source_relation, txn_type, txn_id, transaction_date, due_date, total_amount, rate,
        last_day(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))) AS month_end
    FROM live_documents
    WHERE txn_type = 'invoice' AND transaction_date IS NOT NULL AND total_amount > 0
), paid AS (
    SELECT i.*, coalesce(sum(applied) FILTER (payment_type = 'payment' AND paid_on <= month_end), 0) AS paid
    FROM invoice_months i LEFT JOIN applied_payments USING (source_relation, txn_type, txn_id)
    GROUP BY ALL
), judged AS (
    SELECT *, transaction_date <= month_end AND total_amount > paid AS is_open,
        is_open AND due_date < month_end AS is_late, round((total_amount - paid)::DECIMAL(19, 2) * rate, 4) AS worth
    FROM paid
)
SELECT source_relation, month_end, count(*) FILTER (is_open) AS open_invoices,
    sum(if(is_open, worth, 0))::DECIMAL(19, 4) AS open_amount, count(*) FILTER (is_late) AS overdue_invoices,
    sum(if(is_late, worth, 0))::DECIMAL(19, 4) AS overdue_amount
FROM judged
GROUP BY ALL
