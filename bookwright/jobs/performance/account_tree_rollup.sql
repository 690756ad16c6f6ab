-- uses: live_accounts, corrected_signed_legs
WITH RECURSIVE nodes AS (
    SELECT a.source_relation, a.account_id AS node, up.account_id AS parent, coalesce(booked.own, 0) AS own
    FROM live_accounts a
    LEFT JOIN live_accounts up ON up.source_relation = a.source_relation AND up.account_id = a.parent_account_id
    LEFT JOIN (
        SELECT source_relation, account_id, sum(adjusted_converted_amount) AS own
        FROM corrected_signed_legs GROUP BY ALL
    ) booked ON booked.source_relation = a.source_relation AND booked.account_id = a.account_id::TEXT
), lineage AS (
    SELECT source_relation, node AS start, own, node, parent FROM nodes
    UNION
    SELECT l.source_relation, l.start, l.own, n.node, n.parent
    FROM lineage l JOIN nodes n ON n.source_relation = l.source_relation AND n.node = l.parent
), upwards AS (
    SELECT source_relation, start::TEXT AS account_id, (max(node) FILTER (parent IS NULL))::TEXT AS root_account_id,
        (count(*) - 1)::INT AS depth, own::DECIMAL(19, 4) AS own_amount
    FROM lineage GROUP BY ALL
), downwards AS (
    SELECT source_relation, node::TEXT AS account_id, count(*) AS tree_size, sum(own)::DECIMAL(19, 4) AS tree_amount
    FROM lineage GROUP BY ALL
)
SELECT * FROM upwards JOIN downwards USING (source_relation, account_id)
