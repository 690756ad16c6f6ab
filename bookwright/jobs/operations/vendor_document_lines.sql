-- uses: live_documents, distinct_lines, live_items
WITH chosen AS (
    SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, l.line_index::BIGINT AS transaction_line_id,
        h.txn_type AS transaction_type, h.transaction_date, l.amount, h.total_amount, h.rate,
        h.doc_number, h.department_id::TEXT AS department_id, h.vendor_id::TEXT AS vendor_id,
        coalesce(l.account_expense_account_id, i.expense_account_id)::TEXT AS account_id,
        coalesce(l.account_expense_class_id, if(h.txn_type = 'vendor_credit', l.item_expense_class_id, NULL))::TEXT
            AS class_id,
        coalesce(if(h.txn_type = 'purchase', h.customer_id, NULL), l.account_expense_customer_id,
            l.item_expense_customer_id)::TEXT AS customer_id,
        coalesce(l.account_expense_billable_status, l.item_expense_billable_status) AS billable_status,
        coalesce(l.description, if(h.txn_type = 'bill', i.name, NULL)) AS description,
        if(h.txn_type = 'vendor_credit' OR (h.txn_type = 'purchase' AND h.credit), -1, 1) AS line_sign,
        line_sign AS total_sign
    FROM live_documents h
    JOIN distinct_lines l USING (source_relation, txn_type, txn_id)
    LEFT JOIN live_items i ON i.source_relation = h.source_relation AND i.item_id = l.item_expense_item_id
    WHERE h.txn_type IN ('bill', 'purchase', 'vendor_credit')
)
SELECT * EXCLUDE (amount, total_amount, rate, line_sign, total_sign),
    (line_sign * amount)::DECIMAL(19, 4) AS amount,
    (line_sign * round(amount * rate, 4))::DECIMAL(19, 4) AS converted_amount,
    (total_sign * total_amount)::DECIMAL(19, 4) AS total_amount,
    (total_sign * round(total_amount * rate, 4))::DECIMAL(19, 4) AS total_converted_amount
FROM chosen
