-- uses: expenses_sales_report
WITH centred AS (
    SELECT source_relation, transaction_type, transaction_id, transaction_line_id, account_id, converted_amount,
        quantile_disc(converted_amount, 0.5) OVER (PARTITION BY source_relation, account_id) AS median_amount
    FROM expenses_sales_report
    WHERE transaction_source = 'expense' AND converted_amount > 0
    QUALIFY count(*) OVER (PARTITION BY source_relation, account_id) >= 5
), spread AS (
    SELECT *, quantile_disc(abs(converted_amount - median_amount)::DECIMAL(19, 4), 0.5)
        OVER (PARTITION BY source_relation, account_id) AS typical_deviation
    FROM centred
)
SELECT *, (converted_amount - median_amount) / typical_deviation AS score
FROM spread
WHERE typical_deviation > 0 AND converted_amount - median_amount > 10 * typical_deviation
