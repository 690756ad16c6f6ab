-- uses: month_end_remainders
WITH rated AS (
    SELECT source_relation, txn_type, txn_id::TEXT AS txn_id, month_end, currency_id, open_amount,
        exchange_rate::DECIMAL(18, 8) AS booked_rate,
        (
            SELECT q.rate FROM exchange_rates q
            WHERE q.currency_id = d.currency_id AND q.rate > 0 AND q.rate_date <= d.month_end
            ORDER BY q.rate_date DESC, q.rate_id DESC
            LIMIT 1
        )::DECIMAL(18, 8) AS closing_rate
    FROM month_end_remainders d
    WHERE currency_id <> 'USD' AND open_amount > 0
)
SELECT *, round(open_amount * booked_rate, 4)::DECIMAL(19, 4) AS booked_amount,
    round(open_amount * closing_rate, 4)::DECIMAL(19, 4) AS revalued_amount,
    (if(txn_type = 'bill', -1, 1) * (revalued_amount - booked_amount))::DECIMAL(19, 4) AS unrealized_gain
FROM rated
