SELECT DISTINCT * FROM txn_lines
