-- uses: ap_ar_report, expenses_sales_report
SELECT 'ap_ar_report' AS report, source_relation, to_json(r)::TEXT AS content FROM ap_ar_report r
UNION ALL
SELECT 'expenses_sales_report', source_relation, to_json(r)::TEXT
FROM expenses_sales_report r WHERE transaction_date < DATE '2024-12-01'
