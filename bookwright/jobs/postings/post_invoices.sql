-- uses: live_documents, distinct_lines, live_items, control_accounts, bundle_income_accounts
WITH coded AS (
    SELECT h.*, coalesce(part.line_index, l.line_index) AS place,
        if(l.bundle_id IS NOT NULL AND h.total_amount = 0, 0, coalesce(part.amount, l.amount)) AS amount,
        coalesce(part.class_id, l.sales_item_class_id, l.discount_class_id, h.class_id) AS line_class,
        coalesce(part.account_id, l.account_id, l.sales_item_account_id, i.parent_income_account_id,
            i.income_account_id, b.account_id::BIGINT) AS sale,
        coalesce(sale, l.discount_account_id) AS revenue_account,
        coalesce(l.detail_type, if(sale IS NOT NULL, 'sale',
            if(l.discount_account_id IS NULL, 'NoAccountMapping', 'DiscountLineDetail'))) AS kind
    FROM live_documents h
    JOIN distinct_lines l USING (source_relation, txn_type, txn_id)
    LEFT JOIN live_items i
        ON i.source_relation = h.source_relation AND i.item_id = coalesce(l.sales_item_item_id, l.item_id)
    LEFT JOIN bundle_lines part ON part.source_relation = h.source_relation AND part.txn_id = h.txn_id
    LEFT JOIN bundle_income_accounts b ON b.source_relation = h.source_relation AND b.bundle_id = l.bundle_id::TEXT
    WHERE h.txn_type = 'invoice'
), revenue AS (
    SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, h.place::BIGINT AS transaction_index,
        h.transaction_date, h.customer_id::TEXT AS customer_id,
        NULL::TEXT AS vendor_id, h.amount::DECIMAL(19, 4) AS amount,
        (h.amount * h.posting_rate)::DECIMAL(19, 4) AS converted_amount,
        h.revenue_account::TEXT AS account_id,
        h.line_class::TEXT AS class_id,
        h.department_id::TEXT AS department_id, h.created_at, h.updated_at,
        if(h.label = 'invoice', 'credit', 'debit') AS transaction_type, h.label AS transaction_source
    FROM (SELECT *, if(kind = 'DiscountLineDetail', 'invoice discount', 'invoice') AS label FROM coded) h
    WHERE kind NOT IN ('SubTotalLineDetail', 'NoAccountMapping')
)
SELECT * FROM revenue
UNION ALL
SELECT leg.* REPLACE (c.account_id AS account_id, if(transaction_type = 'debit', 'credit', 'debit') AS transaction_type)
FROM revenue leg
JOIN live_documents h
    ON h.source_relation = leg.source_relation AND h.txn_type = 'invoice' AND h.txn_id::TEXT = leg.transaction_id
LEFT JOIN control_accounts c
    ON c.source_relation = h.source_relation AND c.role = 'receivable' AND c.currency_id = h.currency_id
