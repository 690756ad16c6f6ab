-- uses: general_ledger_by_period
SELECT period_first_day AS calendar_date, COLUMNS('account|_day$'), source_relation, class_id,
    period_net_change AS amount, period_net_converted_change AS converted_amount
FROM general_ledger_by_period
WHERE financial_statement_helper = 'income_statement'
