-- uses: live_documents
SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, 0::BIGINT AS transaction_index,
    h.transaction_date, NULL::TEXT AS customer_id,
    NULL::TEXT AS vendor_id, h.total_amount::DECIMAL(19, 4) AS amount,
    (h.total_amount * h.posting_rate)::DECIMAL(19, 4) AS converted_amount,
    unnest([
        h.credit_card_account_id,
        h.bank_account_id
    ])::TEXT AS account_id,
    NULL::TEXT AS class_id,
    NULL::TEXT AS department_id, h.created_at, h.updated_at,
    unnest(['debit', 'credit']) AS transaction_type, 'credit card payment' AS transaction_source
FROM live_documents h
WHERE h.txn_type = 'credit_card_payment'
