-- uses: live_items
SELECT source_relation, COLUMNS('_id$')::TEXT FROM live_items
