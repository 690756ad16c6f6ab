-- uses: live_documents
WITH bills AS (
    SELECT *, nullif(upper(regexp_replace(doc_number, '[^A-Za-z0-9]', '', 'g')), '') AS compared
    FROM live_documents WHERE txn_type = 'bill'
)
SELECT source_relation, b.txn_id::TEXT AS txn_id, vendor_id::TEXT AS vendor_id, b.doc_number, b.transaction_date,
    total_amount::DECIMAL(19, 4) AS total_amount, count(*) AS earlier_twins,
    first(twin.txn_id ORDER BY twin.transaction_date, twin.txn_id)::TEXT AS first_twin_id
FROM bills b JOIN bills twin USING (source_relation, vendor_id, total_amount, compared)
WHERE twin.currency_id IS NOT DISTINCT FROM b.currency_id
    AND b.transaction_date - twin.transaction_date BETWEEN 0 AND 30
    AND (twin.transaction_date < b.transaction_date OR twin.txn_id < b.txn_id)
GROUP BY ALL
