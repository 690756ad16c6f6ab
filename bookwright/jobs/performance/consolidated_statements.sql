-- uses: ledger_by_period_corrected
SELECT period_first_day, line_level, account_class, if(line_level = 'class', NULL, kind) AS account_type,
    if(line_level = 'account', code, NULL) AS account_number, sum(figure)::DECIMAL(19, 4) AS amount,
    count(DISTINCT source_relation) FILTER (figure <> 0) AS companies
FROM (
    SELECT source_relation, period_first_day, account_class, account_type AS kind, account_number AS code,
        if(financial_statement_helper = 'balance_sheet', period_ending_converted_balance, period_net_converted_change)
            AS figure,
        unnest(['account', 'type', 'class']) AS line_level
    FROM ledger_by_period_corrected
    WHERE account_class IS NOT NULL
)
GROUP BY ALL
