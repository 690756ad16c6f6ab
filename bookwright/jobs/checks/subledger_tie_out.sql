-- uses: corrected_signed_legs, live_documents
SELECT source_relation, side, party::TEXT AS party_id, coalesce(sum(booked), 0)::DECIMAL(19, 4) AS ledger_balance,
    coalesce(sum(owed), 0)::DECIMAL(19, 4) AS document_balance,
    (ledger_balance - document_balance)::DECIMAL(19, 4) AS difference
FROM (
    SELECT source_relation, 'receivable', customer_id::BIGINT, adjusted_amount, 0
    FROM corrected_signed_legs WHERE account_type = 'Accounts Receivable'
    UNION ALL
    SELECT source_relation, 'payable', vendor_id::BIGINT, adjusted_amount, 0
    FROM corrected_signed_legs WHERE account_type = 'Accounts Payable'
    UNION ALL
    SELECT source_relation, 'receivable', customer_id, 0, if(txn_type = 'invoice', balance, -balance)
    FROM live_documents WHERE txn_type IN ('invoice', 'credit_memo')
    UNION ALL
    SELECT source_relation, 'payable', vendor_id, 0, if(txn_type = 'bill', balance, -balance)
    FROM live_documents WHERE txn_type IN ('bill', 'vendor_credit')
) amounts(source_relation, side, party, booked, owed)
GROUP BY source_relation, side, party
HAVING abs(difference) >= 0.01
