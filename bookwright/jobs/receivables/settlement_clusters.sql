-- uses: live_documents
WITH RECURSIVE nodes AS (
    SELECT source_relation, txn_type, txn_id, if(txn_type IN ('invoice', 'bill'), balance, 0) AS owed,
        row_number() OVER (ORDER BY source_relation, txn_type, txn_id) AS node
    FROM live_documents
), named AS (
    SELECT source_relation, txn_type, txn_id, linked_type, linked_id FROM txn_links
    UNION
    SELECT source_relation, txn_type, txn_id, linked_type, linked_id
    FROM txn_lines WHERE txn_type IN ('payment', 'bill_payment')
), edges AS (
    SELECT unnest([a.node, b.node]) AS near, unnest([b.node, a.node]) AS far
    FROM named n
    JOIN nodes a USING (source_relation, txn_type, txn_id)
    JOIN nodes b ON b.source_relation = n.source_relation AND b.txn_type = n.linked_type AND b.txn_id = n.linked_id
    WHERE a.node <> b.node
), reach AS (
    -- Only a node below all its neighbours can head a cluster, and it never passes through a lower one.
    SELECT near AS head, near AS node FROM edges GROUP BY near HAVING near < min(far)
    UNION
    SELECT head, far FROM reach JOIN edges ON near = node WHERE far > head
), members AS (
    SELECT node, min(head) AS head FROM reach GROUP BY node
)
SELECT own.source_relation, own.txn_type, own.txn_id::TEXT AS txn_id, top.txn_type AS cluster_type,
    top.txn_id::TEXT AS cluster_id, count(*) OVER cluster AS cluster_size,
    coalesce(sum(own.owed) OVER cluster, 0)::DECIMAL(19, 4) AS cluster_open_balance
FROM members JOIN nodes own USING (node) JOIN nodes top ON top.node = head
WINDOW cluster AS (PARTITION BY head)
