-- uses: corrected_signed_legs
SELECT source_relation, replace(transaction_source, 'invoice discount', 'invoice') AS transaction_source,
    transaction_id, count(*) AS legs,
    coalesce(sum(amount) FILTER (transaction_type = 'debit'), 0)::DECIMAL(19, 4) AS debit_total,
    coalesce(sum(amount) FILTER (transaction_type = 'credit'), 0)::DECIMAL(19, 4) AS credit_total,
    count(*) FILTER (coalesce(transaction_type, '') NOT IN ('debit', 'credit')) AS sideless_legs,
    count(*) FILTER (financial_statement_helper IS NULL AND amount <> 0) AS unmapped_legs
FROM corrected_signed_legs
GROUP BY ALL
HAVING abs(debit_total - credit_total) >= 0.01 OR sideless_legs + unmapped_legs > 0
