-- uses: live_documents
SELECT source_relation, txn_type, txn_id::TEXT AS txn_id, sync_token, doc_number, transaction_date, due_date,
    customer_id::TEXT AS customer_id, vendor_id::TEXT AS vendor_id, department_id::TEXT AS department_id,
    class_id::TEXT AS class_id, currency_id, exchange_rate::DECIMAL(18, 8) AS exchange_rate,
    total_amount::DECIMAL(19, 4) AS total_amount, balance::DECIMAL(19, 4) AS balance,
    transaction_status, private_note, created_at, updated_at
FROM live_documents
