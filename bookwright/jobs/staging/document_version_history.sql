SELECT source_relation, txn_type, txn_id::TEXT AS txn_id, sync_token,
    lead(sync_token) OVER edits IS NULL AS is_most_recent_record, is_deleted IS TRUE AS is_deleted,
    updated_at AS valid_from, lead(updated_at) OVER edits AS valid_to, total_amount::DECIMAL(19, 4) AS total_amount,
    (total_amount - lag(total_amount) OVER edits)::DECIMAL(19, 4) AS amount_change,
    row_number() OVER edits > 1 AND transaction_date IS DISTINCT FROM lag(transaction_date) OVER edits AS date_changed,
    EXISTS (
        SELECT 1 FROM txn_headers later
        WHERE later.source_relation = v.source_relation AND later.txn_type = v.txn_type AND later.txn_id = v.txn_id
            AND later.sync_token > v.sync_token AND later.synced_at < v.synced_at
    ) AS arrived_late
FROM (SELECT DISTINCT * FROM txn_headers) v
WINDOW edits AS (PARTITION BY source_relation, txn_type, txn_id ORDER BY sync_token)
