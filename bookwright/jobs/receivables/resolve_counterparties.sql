-- uses: customer_tree_exposure, aging_report
WITH RECURSIVE compared AS (
    SELECT source_relation, party_type, party_id::TEXT AS party_id,
        row_number() OVER (ORDER BY source_relation, party_type, parties.party_id) AS node,
        regexp_extract_all(lower(display_name), '[\p{L}\p{Nd}]+') AS words,
        nullif(if(words[-1] IN ('inc', 'llc', 'ltd', 'gmbh'), words[:-2], words), []) AS name,
        nullif(trim(lower(website), ' '), '') AS site
    FROM parties
    WHERE is_deleted IS NOT TRUE AND party_type IN ('customer', 'vendor') AND parent_id IS NULL
), matches AS (
    SELECT node, min(node) OVER (PARTITION BY name) AS other FROM compared WHERE name IS NOT NULL
    UNION
    SELECT node, min(node) OVER (PARTITION BY site) FROM compared WHERE site IS NOT NULL
), edges AS (
    SELECT unnest([node, other]) AS near, unnest([other, node]) AS far FROM matches
), reach AS (
    SELECT node AS head, node FROM compared ANTI JOIN (FROM matches WHERE other < node) USING (node)
    UNION
    SELECT head, far FROM reach JOIN edges ON near = node WHERE far > head
), balances AS (
    SELECT source_relation, 'customer' AS party_type, root_customer_id AS party_id, open_amount
    FROM customer_tree_exposure
    UNION ALL
    SELECT source_relation, 'vendor', party_id, open_amount FROM aging_report WHERE txn_type = 'bill'
)
SELECT own.source_relation, own.party_type, own.party_id, top.source_relation AS master_company,
    top.party_type AS master_type, top.party_id AS master_id, count(*) OVER business AS members,
    count(DISTINCT own.source_relation) OVER business AS companies,
    coalesce(sum(open_amount) FILTER (own.party_type = 'customer') OVER business, 0)::DECIMAL(19, 4) AS open_receivable,
    coalesce(sum(open_amount) FILTER (own.party_type = 'vendor') OVER business, 0)::DECIMAL(19, 4) AS open_payable
FROM compared own
LEFT JOIN balances USING (source_relation, party_type, party_id)
JOIN (SELECT node, min(head) AS head FROM reach GROUP BY node) USING (node)
JOIN compared top ON top.node = head
WINDOW business AS (PARTITION BY head)
