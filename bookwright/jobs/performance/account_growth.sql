-- uses: ledger_by_period_corrected
WITH monthly AS (
    SELECT source_relation, account_id, account_class, period_first_day,
        sum(period_net_converted_change)::DECIMAL(19, 4) AS amount
    FROM ledger_by_period_corrected
    WHERE account_class IN ('Revenue', 'Expense')
    GROUP BY ALL
), trends AS (
    SELECT *, (amount - lag(amount) OVER months)::DECIMAL(19, 4) AS month_change,
        (amount - lag(amount, 12) OVER months) / nullif(abs(lag(amount, 12) OVER months), 0) AS year_growth,
        if(count(*) OVER (months ROWS 11 PRECEDING) = 12, sum(amount) OVER (months ROWS 11 PRECEDING), NULL)
            ::DECIMAL(19, 4) AS trailing_year
    FROM monthly
    WINDOW months AS (PARTITION BY source_relation, account_id ORDER BY period_first_day)
)
SELECT *, 12 * amount / nullif(trailing_year, 0) AS seasonal_index,
    if(month_change IS NULL, NULL,
        rank() OVER (PARTITION BY source_relation, account_class, period_first_day ORDER BY month_change DESC))::INT
        AS change_rank
FROM trends
