-- uses: general_ledger_by_period
SELECT source_relation, lower(account_class) AS income_statement_type,
    sum(period_net_change)::DECIMAL(19, 4) AS ending_balance,
    sum(period_net_converted_change)::DECIMAL(19, 4) AS ending_converted_balance
FROM general_ledger_by_period
WHERE year(period_first_day) = 2024 AND account_class IN ('Revenue', 'Expense')
GROUP BY ALL
