-- uses: distinct_lines, current_headers
SELECT source_relation, txn_type, txn_id::TEXT AS txn_id, line_index::BIGINT AS line_index,
    amount::DECIMAL(19, 4) AS amount, description, transaction_date,
    CASE WHEN sync_token IS NULL THEN 'orphan' WHEN is_deleted THEN 'deleted' ELSE 'live' END AS document_state
FROM distinct_lines LEFT JOIN current_headers USING (source_relation, txn_type, txn_id)
