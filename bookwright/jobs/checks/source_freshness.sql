-- uses: raw_records
SELECT *, date_diff('microsecond', newest_synced_at, TIMESTAMP '2025-01-03 12:00:00') / 3.6e9 AS age_hours,
    CASE WHEN age_hours > 72 THEN 'error' WHEN age_hours > 48 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT table_name, entity, source_relation, max(synced_at) AS newest_synced_at FROM raw_records GROUP BY ALL)
