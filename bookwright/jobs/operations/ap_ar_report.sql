-- uses: bill_settlement, invoice_settlement, live_documents
WITH known AS (
    SELECT * FROM parties WHERE is_deleted IS NOT TRUE
), debts AS (
    SELECT *, if(transaction_type = 'bill', 'vendor', 'customer') AS transaction_with
    FROM (SELECT * FROM invoice_settlement UNION ALL BY NAME SELECT * FROM bill_settlement)
), named AS (
    SELECT s.*, d.fully_qualified_name AS department_name,
        if(h.txn_type = 'bill', p.display_name, p.fully_qualified_name) AS customer_vendor_name,
        p.balance::DECIMAL(19, 4) AS customer_vendor_balance, p.website AS customer_vendor_website,
        if(h.txn_type = 'bill', p.billing_address, h.billing_address) AS address
    FROM debts s
    JOIN live_documents h ON h.source_relation = s.source_relation
        AND h.txn_type = s.transaction_type AND h.txn_id::TEXT = s.transaction_id
    LEFT JOIN known p ON p.source_relation = h.source_relation AND p.party_type = s.transaction_with
        AND p.party_id = if(h.txn_type = 'bill', h.vendor_id, h.customer_id)
    LEFT JOIN known d
        ON d.source_relation = h.source_relation AND d.party_type = 'department' AND d.party_id = h.department_id
)
SELECT * EXCLUDE (address), address.city AS customer_vendor_address_city,
    address.country AS customer_vendor_address_country,
    address.line_1 || address.line_2 AS customer_vendor_address_line,
    (current_balance <> 0 AND due_date < DATE '2025-01-01') IS TRUE AS is_overdue,
    if(is_overdue, DATE '2025-01-01' - due_date, 0)::INT AS days_overdue
FROM named
