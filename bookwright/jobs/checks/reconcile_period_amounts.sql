-- uses: general_ledger_by_period, earlier_ledger_by_period
SELECT source_relation, account_id, account_number, class_id, period_first_day,
    max(period_net_change) FILTER (is_prod) AS prod_net_change,
    max(period_net_change) FILTER (NOT is_prod) AS dev_net_change,
    max(period_net_converted_change) FILTER (is_prod) AS prod_converted_change,
    max(period_net_converted_change) FILTER (NOT is_prod) AS dev_converted_change
FROM (SELECT true AS is_prod, * FROM earlier_ledger_by_period UNION ALL SELECT false, * FROM general_ledger_by_period)
WHERE period_first_day < DATE '2024-12-01'
GROUP BY ALL
HAVING coalesce(
    abs(prod_net_change - dev_net_change) >= 0.01 OR abs(prod_converted_change - dev_converted_change) >= 0.01, true)
