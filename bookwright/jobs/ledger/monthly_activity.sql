-- uses: signed_legs
SELECT source_relation, account_id, class_id, period_first_day, count(*) AS legs,
    coalesce(sum(amount) FILTER (transaction_type = 'debit'), 0)::DECIMAL(19, 4) AS debit_amount,
    coalesce(sum(amount) FILTER (transaction_type = 'credit'), 0)::DECIMAL(19, 4) AS credit_amount,
    coalesce(sum(adjusted_amount), 0)::DECIMAL(19, 4) AS period_net_change,
    coalesce(sum(adjusted_converted_amount), 0)::DECIMAL(19, 4) AS period_net_converted_change
FROM signed_legs
GROUP BY ALL
