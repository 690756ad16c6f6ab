-- uses: signed_legs, profit_and_loss, balance_sheet, cash_flow_statement
SELECT report, month, count(*) AS n, coalesce(sum(plain), 0)::DECIMAL(19, 4) AS plain,
    coalesce(sum(converted), 0)::DECIMAL(19, 4) AS converted
FROM (
    SELECT 'general_ledger', period_first_day, adjusted_amount, adjusted_converted_amount FROM signed_legs
    UNION ALL
    SELECT 'profit_and_loss', period_first_day, amount, converted_amount FROM profit_and_loss
    UNION ALL
    SELECT 'balance_sheet', period_first_day, amount, converted_amount FROM balance_sheet
    UNION ALL
    SELECT 'cash_flow_statement', cash_flow_period, cash_net_period, cash_converted_net_period FROM cash_flow_statement
) stacked(report, month, plain, converted)
GROUP BY ALL
