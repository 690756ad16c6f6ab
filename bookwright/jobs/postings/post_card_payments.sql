SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, h.place::BIGINT AS transaction_index,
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
FROM (
    SELECT *, if(currency_id = 'USD', 1, coalesce(exchange_rate, 1))::DECIMAL(19, 8) AS posting_rate,
        row_number() OVER (PARTITION BY source_relation, txn_id ORDER BY transaction_date, updated_at) - 1 AS place
    FROM (
        SELECT * FROM txn_headers
        WHERE txn_type = 'credit_card_payment'
        QUALIFY row_number() OVER (PARTITION BY source_relation, txn_id, updated_at ORDER BY sync_token DESC) = 1
    )
    WHERE is_deleted IS NOT TRUE
) h
