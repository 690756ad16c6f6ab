-- uses: live_documents
SELECT source_relation, txn_type, txn_id::TEXT AS txn_id, currency_id, total_amount::DECIMAL(19, 4) AS total_amount,
    posting_rate::DECIMAL(18, 8) AS posting_rate, report_rate,
    (total_amount * posting_rate)::DECIMAL(19, 4) AS posting_amount,
    (total_amount * rate)::DECIMAL(19, 4) AS report_amount
FROM live_documents
