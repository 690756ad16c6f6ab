-- uses: live_documents
WITH open_documents AS (
    SELECT *, if(txn_type IN ('invoice', 'credit_memo'), customer_id, vendor_id) AS party_id
    FROM live_documents WHERE balance > 0
), laid_out AS (
    SELECT *,
        sum(balance) OVER (
            PARTITION BY source_relation, txn_type, party_id, currency_id
            ORDER BY if(txn_type IN ('invoice', 'bill'), due_date, NULL), transaction_date, txn_id
        ) AS reach
    FROM open_documents
)
SELECT source_relation, d.txn_type, d.txn_id::TEXT AS txn_id, c.txn_id::TEXT AS credit_id,
    party_id::TEXT AS party_id, currency_id,
    (least(c.reach, d.reach) - greatest(c.reach - c.balance, d.reach - d.balance))::DECIMAL(19, 4) AS applied_amount,
    greatest(c.reach - d.reach, 0)::DECIMAL(19, 4) AS credit_left,
    greatest(d.reach - c.reach, 0)::DECIMAL(19, 4) AS debt_left
FROM laid_out c JOIN laid_out d USING (source_relation, party_id, currency_id)
WHERE (c.txn_type, d.txn_type) IN (('credit_memo', 'invoice'), ('vendor_credit', 'bill')) AND applied_amount > 0
