-- uses: general_ledger_by_period
SELECT lower(account_class) AS balance_sheet_type, sum(period_ending_balance)::DECIMAL(19, 4) AS balance,
    sum(period_ending_converted_balance)::DECIMAL(19, 4) AS converted_balance
FROM (
    SELECT * FROM general_ledger_by_period
    WHERE period_first_day <= DATE '2024-06-30' AND account_class IN ('Asset', 'Liability', 'Equity')
    QUALIFY period_first_day = max(period_first_day) OVER (PARTITION BY source_relation, account_id)
)
GROUP BY ALL
