-- uses: general_ledger_by_period
SELECT period_first_day AS calendar_date, COLUMNS('account|_day$'), source_relation, class_id,
    period_ending_balance AS amount, period_ending_converted_balance AS converted_amount
FROM general_ledger_by_period
WHERE financial_statement_helper = 'balance_sheet'
