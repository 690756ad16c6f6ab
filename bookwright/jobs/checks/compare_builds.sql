-- uses: monthly_report_totals, corrected_report_totals
SELECT coalesce(p.report, d.report) AS report, coalesce(p.month, d.month) AS period_first_day, p.n AS prod_rows,
    d.n AS dev_rows, p.plain AS prod_amount, d.plain AS dev_amount, p.converted AS prod_converted_amount,
    d.converted AS dev_converted_amount
FROM monthly_report_totals p
FULL JOIN corrected_report_totals d ON p.report = d.report AND p.month IS NOT DISTINCT FROM d.month
WHERE p.n IS DISTINCT FROM d.n OR abs(p.plain - d.plain) >= 0.01 OR abs(p.converted - d.converted) >= 0.01
