-- uses: live_documents, control_accounts
SELECT h.txn_id::TEXT AS transaction_id, h.source_relation, h.place::BIGINT AS transaction_index,
    h.transaction_date, NULL::TEXT AS customer_id,
    h.vendor_id::TEXT AS vendor_id, h.total_amount::DECIMAL(19, 4) AS amount,
    (h.total_amount * h.posting_rate)::DECIMAL(19, 4) AS converted_amount,
    unnest([
        h.payable,
        coalesce(h.credit_card_account_id, h.bank_account_id)
    ])::TEXT AS account_id,
    NULL::TEXT AS class_id,
    h.department_id::TEXT AS department_id, h.created_at, h.updated_at,
    unnest(['debit', 'credit']) AS transaction_type, 'bill payment' AS transaction_source
FROM (
    SELECT h.*, c.account_id::BIGINT AS payable,
        row_number() OVER (PARTITION BY h.source_relation, h.txn_id ORDER BY payable) - 1 AS place
    FROM live_documents h
    LEFT JOIN control_accounts c
        ON c.source_relation = h.source_relation AND c.role = 'payable' AND c.currency_id = h.currency_id
    WHERE h.txn_type = 'bill_payment'
) h
