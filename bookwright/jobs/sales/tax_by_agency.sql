-- uses: live_documents
WITH taxes AS (
    SELECT source_relation, date_trunc('quarter', transaction_date)::DATE AS quarter_start,
        tax_agency_id::TEXT AS tax_agency_id, txn_type, credit, coalesce(round(amount * posting_rate, 4), 0) AS tax
    FROM tax_lines t
    JOIN live_documents USING (source_relation, txn_type, txn_id)
    LEFT JOIN tax_rates USING (source_relation, tax_rate_id)
    WHERE t.is_deleted IS NOT TRUE AND transaction_date IS NOT NULL
        AND txn_type IN ('invoice', 'sales_receipt', 'refund_receipt', 'purchase')
)
SELECT source_relation, quarter_start, tax_agency_id,
    sum(if(txn_type IN ('invoice', 'sales_receipt'), tax, 0))::DECIMAL(19, 4) AS tax_collected,
    sum(if(txn_type = 'refund_receipt', tax, 0))::DECIMAL(19, 4) AS tax_refunded,
    sum(if(txn_type = 'purchase', if(credit, -tax, tax), 0))::DECIMAL(19, 4) AS tax_paid,
    (tax_collected - tax_refunded - tax_paid)::DECIMAL(19, 4) AS tax_due
FROM taxes
GROUP BY source_relation, quarter_start, tax_agency_id
