-- uses: corrected_signed_legs
SELECT *, greatest(debit_total - credit_total, 0)::DECIMAL(19, 4) AS debit_balance,
    greatest(credit_total - debit_total, 0)::DECIMAL(19, 4) AS credit_balance
FROM (
    SELECT source_relation, account_id, account_number, account_name, account_class,
        coalesce(sum(converted_amount) FILTER (transaction_type = 'debit'), 0)::DECIMAL(19, 4) AS debit_total,
        coalesce(sum(converted_amount) FILTER (transaction_type = 'credit'), 0)::DECIMAL(19, 4) AS credit_total
    FROM corrected_signed_legs
    WHERE transaction_date <= DATE '2024-09-30' AND transaction_type IN ('debit', 'credit')
    GROUP BY ALL
)
