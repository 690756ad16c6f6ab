-- uses: corrected_signed_legs, classify_accounts
WITH nets AS (
    SELECT source_relation, replace(transaction_source, 'invoice discount', 'invoice') AS kind, transaction_id,
        period_first_day, account_id, account_type IS NOT DISTINCT FROM 'Bank' AS is_bank,
        coalesce(sum(if(transaction_type = 'debit', converted_amount, -converted_amount)), 0) AS net
    FROM corrected_signed_legs
    WHERE transaction_date IS NOT NULL AND transaction_type IN ('debit', 'credit')
    GROUP BY ALL
), moved AS (
    SELECT source_relation, kind, transaction_id, period_first_day, sum(net) AS cash
    FROM nets WHERE is_bank GROUP BY ALL HAVING sum(net) <> 0
), shares AS (
    SELECT m.source_relation, m.period_first_day, n.account_id,
        cash * coalesce(net / sum(net) OVER (PARTITION BY m.source_relation, m.kind, m.transaction_id), 1) AS share
    FROM moved m
    LEFT JOIN nets n ON n.source_relation = m.source_relation AND n.kind = m.kind
        AND n.transaction_id = m.transaction_id AND NOT is_bank AND sign(net) = -sign(cash)
)
SELECT source_relation, period_first_day, account_id, account_name, account_type, count(*) AS transactions,
    sum(greatest(share, 0)) AS cash_in, sum(greatest(-share, 0)) AS cash_out
FROM shares LEFT JOIN classify_accounts USING (source_relation, account_id)
GROUP BY ALL
