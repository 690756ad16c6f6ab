SELECT * FROM txn_lines WHERE synced_at < TIMESTAMP '2024-12-01'
