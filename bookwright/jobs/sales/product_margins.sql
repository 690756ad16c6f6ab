-- uses: expenses_sales_report, live_items
WITH sold AS (
    SELECT source_relation, year(transaction_date)::INT AS sales_year, item_id,
        coalesce(sum(if(transaction_type IN ('invoice', 'sales_receipt'), item_quantity, -item_quantity)), 0)
            ::DECIMAL(18, 8) AS units,
        coalesce(sum(converted_amount), 0)::DECIMAL(19, 4) AS revenue
    FROM expenses_sales_report
    WHERE transaction_source = 'sales' AND item_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
), costed AS (
    SELECT s.*, i.name AS item_name, (units::DECIMAL(20, 8) * i.purchase_cost)::DECIMAL(19, 4) AS cost,
        (revenue - cost)::DECIMAL(19, 4) AS margin
    FROM sold s LEFT JOIN live_items i ON i.source_relation = s.source_relation AND i.item_id::TEXT = s.item_id
)
SELECT *,
    if(margin IS NULL, NULL, rank() OVER (PARTITION BY source_relation, sales_year ORDER BY margin DESC))::INT
        AS margin_rank
FROM costed
