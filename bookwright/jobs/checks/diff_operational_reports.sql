-- uses: operational_rows, earlier_operational_rows
SELECT report, source_relation, 'from prod' AS source, count(*) AS row_count
FROM (FROM earlier_operational_rows EXCEPT FROM operational_rows) GROUP BY ALL
UNION ALL
SELECT report, source_relation, 'from dev', count(*)
FROM (FROM operational_rows EXCEPT FROM earlier_operational_rows) GROUP BY ALL
