-- uses: live_documents, applied_payments
WITH settled AS (
    SELECT source_relation, date_trunc('month', paid_on)::DATE AS period_first_day, txn_type, currency_id, applied,
        round(applied * posting_rate, 4) AS booked, round(applied * paid_rate, 4) AS paid,
        if(txn_type = 'invoice', paid - booked, booked - paid) AS difference,
        exchange_rate IS NOT NULL AND paid_at_known_rate AS rated
    FROM live_documents JOIN applied_payments USING (source_relation, txn_type, txn_id)
    WHERE (txn_type, payment_type) IN (('invoice', 'payment'), ('bill', 'bill_payment'))
        AND currency_id <> 'USD' AND paid_on IS NOT NULL
)
SELECT source_relation, period_first_day, txn_type, currency_id,
    coalesce(sum(applied) FILTER (rated), 0)::DECIMAL(19, 4) AS foreign_amount,
    coalesce(sum(booked) FILTER (rated), 0)::DECIMAL(19, 4) AS booked_value,
    coalesce(sum(paid) FILTER (rated), 0)::DECIMAL(19, 4) AS settled_value,
    coalesce(sum(difference) FILTER (rated), 0)::DECIMAL(19, 4) AS gain,
    coalesce(sum(applied) FILTER (NOT rated), 0)::DECIMAL(19, 4) AS unrated_amount,
    coalesce(sum(difference) FILTER (NOT rated), 0)::DECIMAL(19, 4) AS unrated_difference
FROM settled
GROUP BY ALL
