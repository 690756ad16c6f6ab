-- uses: raw_records
SELECT table_name, entity, source_relation, sum(n)::BIGINT AS raw_rows, sum(n - 1)::BIGINT AS copy_rows,
    count(*) FILTER (superseded) AS superseded_rows,
    count(*) FILTER (NOT superseded AND is_deleted) AS deleted_rows,
    count(*) FILTER (NOT superseded AND is_deleted IS NOT TRUE) AS staged_rows
FROM raw_records
GROUP BY ALL
