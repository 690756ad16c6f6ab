-- uses: general_ledger
SELECT source_relation, transaction_source, transaction_id, transaction_index, transaction_type, transaction_date,
    account_id, class_id, updated_at, adjusted_amount, adjusted_converted_amount, running_balance,
    running_converted_balance
FROM general_ledger
