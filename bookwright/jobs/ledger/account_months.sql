-- uses: monthly_activity, classify_accounts
WITH grid AS (
    SELECT *, unnest((
        SELECT generate_series(min(period_first_day), max(period_first_day), INTERVAL 1 MONTH) FROM monthly_activity
    ))::DATE AS period_first_day
    FROM (SELECT DISTINCT source_relation, account_id, class_id FROM monthly_activity)
), changes AS (
    SELECT g.*, coalesce(a.period_net_change, 0) AS period_net_change,
        coalesce(a.period_net_converted_change, 0) AS period_net_converted_change
    FROM grid g
    LEFT JOIN monthly_activity a ON a.source_relation = g.source_relation AND a.account_id = g.account_id
        AND a.class_id IS NOT DISTINCT FROM g.class_id AND a.period_first_day = g.period_first_day
), carried AS (
    SELECT *, (financial_statement_helper IS NOT DISTINCT FROM 'balance_sheet')::INT AS carries
    FROM changes LEFT JOIN classify_accounts USING (source_relation, account_id)
)
SELECT * EXCLUDE (carries, account_transaction_type, account_current_balance, multiplier, adjusted_balance),
    date_trunc('year', period_first_day)::DATE AS date_year, last_day(period_first_day) AS period_last_day,
    (carries * sum(period_net_change) OVER so_far)::DECIMAL(19, 4) AS period_ending_balance,
    (period_ending_balance - carries * period_net_change)::DECIMAL(19, 4) AS period_beginning_balance,
    (carries * sum(period_net_converted_change) OVER so_far)::DECIMAL(19, 4) AS period_ending_converted_balance,
    (period_ending_converted_balance - carries * period_net_converted_change)::DECIMAL(19, 4)
        AS period_beginning_converted_balance
FROM carried
WINDOW so_far AS (PARTITION BY source_relation, account_id, class_id ORDER BY period_first_day)
