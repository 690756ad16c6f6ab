-- uses: account_months
WITH income AS (
    SELECT source_relation, date_year, period_first_day, period_last_day,
        sum(effect * period_net_change)::DECIMAL(19, 4) AS period_net_change,
        sum(effect * period_net_converted_change)::DECIMAL(19, 4) AS period_net_converted_change
    FROM (
        SELECT *, CASE account_class WHEN 'Revenue' THEN 1 WHEN 'Expense' THEN -1 ELSE 0 END AS effect
        FROM account_months
    )
    GROUP BY ALL
)
SELECT *,
    (sum(period_net_change) OVER so_far)::DECIMAL(19, 4) AS period_ending_balance,
    (period_ending_balance - period_net_change)::DECIMAL(19, 4) AS period_beginning_balance,
    (sum(period_net_converted_change) OVER so_far)::DECIMAL(19, 4) AS period_ending_converted_balance,
    (period_ending_converted_balance - period_net_converted_change)::DECIMAL(19, 4)
        AS period_beginning_converted_balance,
    -- The account that carries accumulated profit.
    unnest({
        account_id: '9999', account_number: '9999-00', account_name: 'Net Income Adjustment', is_sub_account: false,
        parent_account_number: NULL::TEXT, parent_account_name: NULL::TEXT, account_type: 'Equity',
        account_sub_type: 'RetainedEarnings', account_class: 'Equity', class_id: NULL::TEXT,
        financial_statement_helper: 'balance_sheet'})
FROM income
WINDOW so_far AS (PARTITION BY source_relation ORDER BY period_first_day)
