SELECT * FROM txn_headers WHERE synced_at < TIMESTAMP '2024-12-01'
