-- uses: live_documents, distinct_lines, live_items
WITH chosen AS (
    SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, l.line_index::BIGINT AS transaction_line_id,
        h.txn_type AS transaction_type, h.transaction_date, l.amount, h.total_amount, h.rate,
        h.doc_number, h.department_id::TEXT AS department_id, h.customer_id::TEXT AS customer_id,
        NULL::TEXT AS vendor_id, NULL::TEXT AS billable_status, l.description, l.sold::TEXT AS item_id,
        coalesce(if(h.txn_type = 'invoice', l.quantity, NULL), l.sales_item_quantity)::DECIMAL(18, 8) AS item_quantity,
        l.sales_item_unit_price::DECIMAL(19, 4) AS item_unit_price,
        if(h.txn_type = 'invoice', coalesce(l.discount_class_id, l.sales_item_class_id), h.class_id)::TEXT AS class_id,
        CASE h.txn_type
            WHEN 'invoice' THEN coalesce(l.account_id, i.income_account_id, i.expense_account_id, i.asset_account_id)
            WHEN 'sales_receipt' THEN coalesce(i.income_account_id, i.asset_account_id, i.expense_account_id)
            WHEN 'refund_receipt' THEN
                coalesce(l.sales_item_account_id, i.asset_account_id, i.income_account_id, i.expense_account_id)
            ELSE coalesce(l.sales_item_account_id, i.income_account_id, i.asset_account_id, i.expense_account_id)
        END::TEXT AS account_id,
        if(h.txn_type IN ('invoice', 'sales_receipt'), 1, -1) AS line_sign, line_sign AS total_sign
    FROM live_documents h
    JOIN (SELECT *, coalesce(sales_item_item_id, if(txn_type = 'invoice', item_id, NULL)) AS sold FROM distinct_lines) l
        USING (source_relation, txn_type, txn_id)
    LEFT JOIN live_items i ON i.source_relation = h.source_relation AND i.item_id = l.sold
    WHERE h.txn_type IN ('invoice', 'sales_receipt', 'refund_receipt', 'credit_memo')
)
SELECT * EXCLUDE (amount, total_amount, rate, line_sign, total_sign),
    (line_sign * amount)::DECIMAL(19, 4) AS amount,
    (line_sign * round(amount * rate, 4))::DECIMAL(19, 4) AS converted_amount,
    (total_sign * total_amount)::DECIMAL(19, 4) AS total_amount,
    (total_sign * round(total_amount * rate, 4))::DECIMAL(19, 4) AS total_converted_amount
FROM chosen
