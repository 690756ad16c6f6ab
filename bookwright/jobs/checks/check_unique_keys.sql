-- uses: signed_legs
SELECT source_relation, transaction_source, transaction_id, transaction_index, account_id, transaction_type,
    count(*) AS n_records, coalesce(sum(adjusted_amount), 0)::DECIMAL(19, 4) AS adjusted_total
FROM signed_legs
GROUP BY ALL
HAVING n_records > 1
