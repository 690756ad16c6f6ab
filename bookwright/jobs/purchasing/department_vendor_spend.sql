-- uses: expenses_sales_report
SELECT *, (row_number() OVER ranked)::INT AS vendor_rank,
    sum(spend) OVER ranked / nullif(sum(spend) OVER budget, 0) AS cumulative_share
FROM (
    SELECT source_relation, year(transaction_date)::INT AS spend_year, department_id, department_name, vendor_id,
        vendor_name, count(*) AS line_count, coalesce(sum(converted_amount), 0)::DECIMAL(19, 4) AS spend
    FROM expenses_sales_report
    WHERE transaction_source = 'expense' AND vendor_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
WINDOW budget AS (PARTITION BY source_relation, spend_year, department_id),
    ranked AS (PARTITION BY source_relation, spend_year, department_id ORDER BY spend DESC, vendor_id::BIGINT)
