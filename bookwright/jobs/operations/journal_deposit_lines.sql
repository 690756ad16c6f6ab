-- uses: live_documents, distinct_lines
WITH chosen AS (
    SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, l.line_index::BIGINT AS transaction_line_id,
        h.txn_type AS transaction_type, h.transaction_date, l.amount, h.total_amount, h.rate,
        l.description, 1 AS total_sign,
        unnest(if(h.txn_type = 'deposit', {
            doc_number: NULL, account_id: l.deposit_account_id::TEXT, class_id: l.deposit_class_id::TEXT,
            department_id: h.department_id::TEXT, customer_id: l.deposit_customer_id::TEXT, vendor_id: NULL,
            billable_status: NULL, line_sign: 1
        }, {
            doc_number: h.doc_number, account_id: l.account_id::TEXT, class_id: l.class_id::TEXT,
            department_id: l.department_id::TEXT, customer_id: l.customer_id::TEXT, vendor_id: l.vendor_id::TEXT,
            billable_status: l.billable_status, line_sign: if(lower(l.posting_type) = 'credit', -1, 1)
        }))
    FROM live_documents h
    JOIN distinct_lines l USING (source_relation, txn_type, txn_id)
    WHERE h.txn_type IN ('journal_entry', 'deposit')
)
SELECT * EXCLUDE (amount, total_amount, rate, line_sign, total_sign),
    (line_sign * amount)::DECIMAL(19, 4) AS amount,
    (line_sign * round(amount * rate, 4))::DECIMAL(19, 4) AS converted_amount,
    (total_sign * total_amount)::DECIMAL(19, 4) AS total_amount,
    (total_sign * round(total_amount * rate, 4))::DECIMAL(19, 4) AS total_converted_amount
FROM chosen
