-- uses: signed_legs, balance_sheet, profit_and_loss, cash_flow_statement, expenses_sales_report
WITH keyed_legs AS (
    SELECT *, [transaction_id, source_relation, transaction_index::TEXT, account_id, transaction_type,
        transaction_source] AS leg
    FROM signed_legs
)
SELECT check_name, to_json(parts)::TEXT AS compared, coalesce(sum(plain), 0) AS plain,
    coalesce(sum(converted), 0) AS converted
FROM (
    SELECT 'ledger', leg, adjusted_amount, adjusted_converted_amount FROM keyed_legs
    UNION ALL
    SELECT 'deposits', leg, adjusted_amount, adjusted_converted_amount
    FROM keyed_legs WHERE transaction_source = 'deposit'
    UNION ALL
    SELECT 'balance_sheet', [period_first_day::TEXT], amount, converted_amount FROM balance_sheet
    UNION ALL
    SELECT 'profit_and_loss', [period_first_day::TEXT], amount, converted_amount FROM profit_and_loss
    UNION ALL
    SELECT 'cash_flow', [cash_flow_period::TEXT], cash_ending_period, cash_converted_ending_period
    FROM cash_flow_statement
    UNION ALL
    SELECT 'expenses_sales', [source_relation, transaction_id, transaction_line_id::TEXT, item_id], 0, 0
    FROM expenses_sales_report
) stacked(check_name, parts, plain, converted)
GROUP BY ALL
