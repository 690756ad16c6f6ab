-- uses: live_documents, month_end_remainders
WITH buckets(age_bucket, youngest, oldest) AS (
    VALUES ('not_due', 0, 0), ('days_1_30', 1, 30), ('days_31_60', 31, 60), ('days_61_90', 61, 90),
        ('days_over_90', 91, 10000000)
), aged AS (
    SELECT r.source_relation, r.month_end, greatest(r.month_end - r.due_date, 0) AS age,
        round(r.open_amount * r.rate, 4) AS owed,
        round(greatest(least(later.open_amount, r.open_amount), 0)::DECIMAL(19, 4) * r.rate, 4) AS lost
    FROM month_end_remainders r
    LEFT JOIN month_end_remainders later ON later.source_relation = r.source_relation AND later.txn_id = r.txn_id
        AND later.txn_type = r.txn_type AND later.month_end = last_day(r.month_end + INTERVAL 12 MONTH)
    WHERE r.txn_type = 'invoice' AND r.open_amount > 0
), sums AS (
    SELECT c.source_relation, age_bucket,
        coalesce(sum(owed) FILTER (month_end <= DATE '2023-12-31'), 0)::DECIMAL(19, 4) AS observed_amount,
        coalesce(sum(lost) FILTER (month_end <= DATE '2023-12-31'), 0)::DECIMAL(19, 4) AS lost_amount,
        count(*) FILTER (month_end = DATE '2024-12-31') AS open_invoices,
        coalesce(sum(owed) FILTER (month_end = DATE '2024-12-31'), 0)::DECIMAL(19, 4) AS open_amount
    FROM (
        SELECT DISTINCT source_relation FROM live_documents
        WHERE txn_type = 'invoice' AND transaction_date IS NOT NULL AND total_amount > 0
    ) c
    CROSS JOIN buckets
    LEFT JOIN aged ON aged.source_relation = c.source_relation AND age BETWEEN youngest AND oldest
    GROUP BY ALL
)
SELECT *,
    coalesce(lost_amount / nullif(observed_amount, 0),
        sum(lost_amount) OVER bucket / nullif(sum(observed_amount) OVER bucket, 0)) AS loss_rate,
    open_amount * loss_rate AS allowance
FROM sums
WINDOW bucket AS (PARTITION BY age_bucket)
