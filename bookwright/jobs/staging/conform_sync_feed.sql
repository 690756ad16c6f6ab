WITH objects AS (
    SELECT DISTINCT *,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM sync_feed
), typed AS (
    SELECT feed_id, source_relation, txn_type, txn_id::TEXT AS txn_id,
        try_cast(regexp_extract(body ->> 'sync_token', '^(\d+)(\.0)?$', 1) AS INT) AS sync_token,
        try_cast(regexp_extract(body ->> 'transaction_date', '^\d{4}-\d\d-\d\d') AS DATE) AS transaction_date,
        try_cast(regexp_extract(body ->> 'due_date', '^\d{4}-\d\d-\d\d') AS DATE) AS due_date,
        nullif(regexp_extract(body ->> 'customer_id', '^(\d+)(\.0)?$', 1), '') AS customer_id,
        nullif(regexp_extract(body ->> 'vendor_id', '^(\d+)(\.0)?$', 1), '') AS vendor_id,
        nullif(body ->> 'currency_id', '') AS currency_id,
        try_cast(body ->> 'exchange_rate' AS DECIMAL(18, 8)) AS exchange_rate,
        try_cast(body ->> 'total_amount' AS DECIMAL(19, 4)) AS total_amount,
        try_cast(body ->> 'balance' AS DECIMAL(19, 4)) AS balance,
        CASE WHEN body IS NOT NULL THEN coalesce(lower(body ->> 'is_deleted') = 'true', false) END AS is_deleted
    FROM objects
)
SELECT *,
    CASE WHEN is_deleted IS NULL THEN 'malformed'
         WHEN txn_id IS NULL THEN 'no_id'
         WHEN sync_token IS NULL THEN 'no_version' END AS reject_reason
FROM typed
