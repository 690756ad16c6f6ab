-- uses: live_documents
WITH RECURSIVE customers AS (
    SELECT * FROM parties WHERE party_type = 'customer' AND is_deleted IS NOT TRUE
), family AS (
    SELECT c.source_relation, c.party_id AS root, c.display_name AS root_name, c.party_id AS customer_id, 0 AS depth
    FROM customers c ANTI JOIN customers up ON up.source_relation = c.source_relation AND up.party_id = c.parent_id
    UNION ALL
    SELECT f.source_relation, root, root_name, c.party_id, depth + 1
    FROM family f JOIN customers c ON c.source_relation = f.source_relation AND c.parent_id = f.customer_id
)
SELECT source_relation, root::TEXT AS root_customer_id, root_name, count(DISTINCT customer_id) AS members,
    max(depth) AS max_depth, count(txn_id) AS open_invoices,
    coalesce(sum(round(balance * rate, 4)), 0)::DECIMAL(19, 4) AS open_amount
FROM family
LEFT JOIN (FROM live_documents WHERE txn_type = 'invoice' AND balance <> 0) USING (source_relation, customer_id)
GROUP BY ALL
