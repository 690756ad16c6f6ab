-- uses: general_ledger, general_ledger_by_period, profit_and_loss, balance_sheet, cash_flow_statement
-- uses: ap_ar_report, expenses_sales_report
SELECT report, source_relation, count(*) AS row_count, coalesce(sum(plain), 0)::DECIMAL(19, 4) AS amount_total,
    coalesce(sum(converted), 0)::DECIMAL(19, 4) AS converted_total
FROM (
    SELECT 'general_ledger', source_relation, adjusted_amount, adjusted_converted_amount FROM general_ledger
    UNION ALL
    SELECT 'general_ledger_by_period', source_relation, period_net_change, period_net_converted_change
    FROM general_ledger_by_period
    UNION ALL
    SELECT 'profit_and_loss', source_relation, amount, converted_amount FROM profit_and_loss
    UNION ALL
    SELECT 'balance_sheet', source_relation, amount, converted_amount FROM balance_sheet
    UNION ALL
    SELECT 'cash_flow_statement', source_relation, cash_net_period, cash_converted_net_period FROM cash_flow_statement
    UNION ALL
    SELECT 'ap_ar_report', source_relation, total_amount, total_converted_amount FROM ap_ar_report
    UNION ALL
    SELECT 'expenses_sales_report', source_relation, amount, converted_amount FROM expenses_sales_report
) stacked(report, source_relation, plain, converted)
GROUP BY ALL
