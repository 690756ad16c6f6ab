-- uses: standard_legs, classify_accounts
SELECT leg.*, chart.* EXCLUDE (source_relation, account_id),
    date_trunc('month', transaction_date)::DATE AS period_first_day, last_day(transaction_date) AS period_last_day,
    if(transaction_type = account_transaction_type, amount, -amount) AS adjusted_amount,
    if(transaction_type = account_transaction_type, converted_amount, -converted_amount) AS adjusted_converted_amount
FROM standard_legs leg
LEFT JOIN classify_accounts chart USING (source_relation, account_id)
