-- uses: live_documents, stage_parties
WITH unpaid AS (
    SELECT source_relation, txn_type, if(txn_type = 'bill', 'vendor', 'customer') AS party_type,
        if(txn_type = 'bill', vendor_id, customer_id)::TEXT AS party_id, round(balance * rate, 4) AS owed,
        coalesce(DATE '2025-01-01' - due_date, 0) AS age
    FROM live_documents
    WHERE txn_type IN ('invoice', 'bill') AND balance <> 0
)
SELECT source_relation, txn_type, party_id, display_name AS party_name, count(*) AS open_documents,
    sum(owed)::DECIMAL(19, 4) AS open_amount, sum(if(age <= 0, owed, 0))::DECIMAL(19, 4) AS not_due,
    sum(if(age > 0 AND age <= 30, owed, 0))::DECIMAL(19, 4) AS days_1_30,
    sum(if(age > 30 AND age <= 60, owed, 0))::DECIMAL(19, 4) AS days_31_60,
    sum(if(age > 60 AND age <= 90, owed, 0))::DECIMAL(19, 4) AS days_61_90,
    sum(if(age > 90, owed, 0))::DECIMAL(19, 4) AS days_over_90
FROM unpaid LEFT JOIN stage_parties USING (source_relation, party_type, party_id)
GROUP BY ALL
