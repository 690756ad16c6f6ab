-- uses: ledger_by_period_corrected
WITH totals AS (
    SELECT source_relation, period_first_day,
        sum(if(account_class = 'Revenue', period_net_converted_change, 0))::DECIMAL(19, 4) AS revenue,
        sum(if(account_class = 'Expense', period_net_converted_change, 0))::DECIMAL(19, 4) AS expenses,
        sum(if(account_class = 'Expense' AND account_type = 'Cost of Goods Sold', period_net_converted_change, 0))
            ::DECIMAL(19, 4) AS cost_of_goods,
        sum(if(account_class = 'Asset', period_ending_converted_balance, 0))::DECIMAL(19, 4) AS assets,
        sum(if(account_class = 'Liability', period_ending_converted_balance, 0))::DECIMAL(19, 4) AS liabilities,
        sum(if(account_class = 'Equity', period_ending_converted_balance, 0))::DECIMAL(19, 4) AS equity
    FROM ledger_by_period_corrected
    GROUP BY ALL
)
SELECT *, (revenue - expenses)::DECIMAL(19, 4) AS net_income,
    (assets - liabilities - equity)::DECIMAL(19, 4) AS imbalance,
    (revenue - cost_of_goods) / nullif(revenue, 0) AS gross_margin, net_income / nullif(revenue, 0) AS net_margin,
    liabilities / nullif(equity, 0) AS debt_to_equity, net_income / nullif(assets, 0) AS return_on_assets
FROM totals
