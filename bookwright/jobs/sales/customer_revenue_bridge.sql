-- uses: expenses_sales_report
WITH sold AS (
    SELECT source_relation, customer_id, date_trunc('quarter', transaction_date)::DATE AS quarter_start,
        greatest(sum(converted_amount), 0) AS amount
    FROM expenses_sales_report
    WHERE transaction_source = 'sales' AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT source_relation, customer_id,
        unnest(generate_series(since, (SELECT max(quarter_start) FROM sold), INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM (SELECT source_relation, customer_id, min(quarter_start) AS since FROM sold GROUP BY ALL)
), compared AS (
    SELECT source_relation, quarter_start, coalesce(amount, 0) AS this, coalesce(lag(amount) OVER history, 0) AS past,
        this > 0 AND sum(amount) OVER history = this AS is_new
    FROM grid LEFT JOIN sold USING (source_relation, customer_id, quarter_start)
    WINDOW history AS (PARTITION BY source_relation, customer_id ORDER BY quarter_start)
)
SELECT source_relation, quarter_start, sum(past)::DECIMAL(19, 4) AS previous_sales,
    sum(if(is_new, this, 0))::DECIMAL(19, 4) AS new_sales,
    sum(if(past = 0 AND NOT is_new, this, 0))::DECIMAL(19, 4) AS returning_sales,
    sum(if(past > 0, greatest(this - past, 0), 0))::DECIMAL(19, 4) AS expansion,
    sum(if(this > 0, least(this - past, 0), 0))::DECIMAL(19, 4) AS contraction,
    sum(if(this = 0, -past, 0))::DECIMAL(19, 4) AS lost_sales, sum(this)::DECIMAL(19, 4) AS sales,
    count(*) FILTER (this > 0) AS active_customers, count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (this = 0 AND past > 0) AS lost_customers
FROM compared
GROUP BY ALL
