-- uses: balance_sheet
SELECT * EXCLUDE (calendar_date, period_first_day, period_last_day, amount, converted_amount, account_ordinal),
    period_first_day AS cash_flow_period,
    md5(array_to_string([coalesce(length(part) || ':' || part, '-')
        FOR part IN [account_id, source_relation, period_first_day::TEXT, class_id]], '')) AS account_unique_id,
    -- The first of these four tests that holds gives the type.
    list_position([
        account_type = 'Bank',
        account_type IN ('Accounts Receivable', 'Credit Card', 'Other Current Asset', 'Accounts Payable',
            'Other Current Liability') OR account_name = 'Net Income Adjustment',
        account_type IN ('Fixed Asset', 'Other Asset'),
        account_type = 'Long Term Liability' OR account_class = 'Equity'
    ], true) AS cash_flow_ordinal,
    ['Cash or Cash Equivalents', 'Operating', 'Investing', 'Financing'][cash_flow_ordinal] AS cash_flow_type,
    amount AS cash_ending_period, lag(amount, 1, 0) OVER months AS cash_beginning_period,
    (amount - cash_beginning_period)::DECIMAL(19, 4) AS cash_net_period,
    converted_amount AS cash_converted_ending_period,
    lag(converted_amount, 1, 0) OVER months AS cash_converted_beginning_period,
    (converted_amount - cash_converted_beginning_period)::DECIMAL(19, 4) AS cash_converted_net_period
FROM balance_sheet
WINDOW months AS (PARTITION BY source_relation, account_id, account_number, class_id ORDER BY period_first_day)
