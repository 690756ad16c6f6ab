-- uses: current_headers, conform_sync_feed
WITH versions AS (
    SELECT source_relation, txn_type, txn_id::TEXT AS txn_id, sync_token, transaction_date, due_date,
        customer_id::TEXT AS customer_id, vendor_id::TEXT AS vendor_id, currency_id, exchange_rate, total_amount,
        balance, is_deleted
    FROM current_headers
    UNION ALL BY NAME
    SELECT * FROM conform_sync_feed WHERE reject_reason IS NULL
)
SELECT * EXCLUDE (is_deleted, feed_id, reject_reason),
    CASE WHEN feed_id IS NULL THEN 'kept' WHEN bool_or(feed_id IS NULL) OVER document THEN 'updated' ELSE 'inserted' END
        AS origin
FROM versions
WHERE txn_type IN ('invoice', 'bill')
WINDOW document AS (PARTITION BY source_relation, txn_type, txn_id)
QUALIFY row_number() OVER (document ORDER BY sync_token DESC, feed_id DESC NULLS FIRST) = 1 AND is_deleted IS NOT TRUE
