SELECT table_name, column_name, row_count, row_count - filled AS null_count, row_count = filled AS passed
FROM (
    SELECT 'txn_headers', 'txn_id', count(*), count(txn_id) FROM txn_headers
    UNION ALL SELECT 'txn_headers', 'transaction_date', count(*), count(transaction_date) FROM txn_headers
    UNION ALL SELECT 'txn_headers', 'currency_id', count(*), count(currency_id) FROM txn_headers
    UNION ALL SELECT 'txn_headers', 'total_amount', count(*), count(total_amount) FROM txn_headers
    UNION ALL SELECT 'txn_lines', 'txn_id', count(*), count(txn_id) FROM txn_lines
    UNION ALL SELECT 'txn_lines', 'amount', count(*), count(amount) FROM txn_lines
    UNION ALL SELECT 'tax_lines', 'txn_id', count(*), count(txn_id) FROM tax_lines
    UNION ALL SELECT 'tax_lines', 'line_index', count(*), count(line_index) FROM tax_lines
    UNION ALL SELECT 'tax_lines', 'tax_rate_id', count(*), count(tax_rate_id) FROM tax_lines
    UNION ALL SELECT 'txn_links', 'txn_id', count(*), count(txn_id) FROM txn_links
    UNION ALL SELECT 'txn_links', 'linked_id', count(*), count(linked_id) FROM txn_links
    UNION ALL SELECT 'accounts', 'account_id', count(*), count(account_id) FROM accounts
    UNION ALL SELECT 'accounts', 'account_type', count(*), count(account_type) FROM accounts
    UNION ALL SELECT 'products', 'item_id', count(*), count(item_id) FROM products
    UNION ALL SELECT 'parties', 'party_id', count(*), count(party_id) FROM parties
    UNION ALL SELECT 'parties', 'display_name', count(*), count(display_name) FROM parties
    UNION ALL SELECT 'sync_feed', 'txn_id', count(*), count(txn_id) FROM sync_feed
    UNION ALL SELECT 'sync_feed', 'payload', count(*), count(payload) FROM sync_feed
) counted(table_name, column_name, row_count, filled)
