-- Each distinct raw row, with how often it was delivered.
SELECT 'txn_headers' AS table_name, txn_type AS entity, source_relation, synced_at, n, is_deleted,
    sync_token < max(sync_token) OVER (PARTITION BY source_relation, txn_type, txn_id) AS superseded
FROM (SELECT *, count(*) AS n FROM txn_headers GROUP BY ALL)
UNION ALL
SELECT 'txn_lines', txn_type, source_relation, synced_at, n, false, false
FROM (SELECT *, count(*) AS n FROM txn_lines GROUP BY ALL)
UNION ALL
SELECT 'tax_lines', txn_type, source_relation, synced_at, n, is_deleted, false
FROM (SELECT *, count(*) AS n FROM tax_lines GROUP BY ALL)
UNION ALL
SELECT 'txn_links', txn_type, source_relation, synced_at, n, false, false
FROM (SELECT *, count(*) AS n FROM txn_links GROUP BY ALL)
UNION ALL
SELECT 'parties', party_type, source_relation, synced_at, n, is_deleted, false
FROM (SELECT *, count(*) AS n FROM parties GROUP BY ALL)
UNION ALL
SELECT 'accounts', 'accounts', source_relation, synced_at, n, is_deleted, false
FROM (SELECT *, count(*) AS n FROM accounts GROUP BY ALL)
UNION ALL
SELECT 'products', 'products', source_relation, synced_at, n, is_deleted, false
FROM (SELECT *, count(*) AS n FROM products GROUP BY ALL)
UNION ALL
SELECT 'bundle_items', 'bundle_items', source_relation, synced_at, n, false, false
FROM (SELECT *, count(*) AS n FROM bundle_items GROUP BY ALL)
UNION ALL
SELECT 'bundle_lines', 'bundle_lines', source_relation, synced_at, n, false, false
FROM (SELECT *, count(*) AS n FROM bundle_lines GROUP BY ALL)
UNION ALL
SELECT 'tax_rates', 'tax_rates', source_relation, synced_at, n, false, false
FROM (SELECT *, count(*) AS n FROM tax_rates GROUP BY ALL)
