-- uses: live_accounts
WITH eligible AS (
    SELECT * FROM live_accounts WHERE active AND NOT sub_account
), roles AS (
    SELECT source_relation, 'receivable' AS role, account_id, currency_id
    FROM eligible WHERE account_type = 'Accounts Receivable'
    UNION ALL
    SELECT source_relation, 'payable', account_id, currency_id FROM eligible WHERE account_type = 'Accounts Payable'
    UNION ALL
    SELECT source_relation, 'undeposited', account_id, NULL FROM eligible WHERE account_sub_type = 'UndepositedFunds'
)
SELECT * REPLACE (account_id::TEXT AS account_id),
    count(*) OVER (PARTITION BY source_relation, role, currency_id) AS candidates
FROM roles
