-- uses: cash_flow_statement
WITH rules AS (SELECT * FROM report_rules WHERE rule_set = 'cash_flow')
SELECT line.* EXCLUDE (is_sub_account, parent_account_number, parent_account_name, account_unique_id) REPLACE (
    coalesce(n.cash_flow_type, s.cash_flow_type, t.cash_flow_type, c.cash_flow_type) AS cash_flow_type,
    coalesce(n.ordinal, s.ordinal, t.ordinal, c.ordinal) AS cash_flow_ordinal)
FROM cash_flow_statement line
LEFT JOIN rules n ON n.account_number = line.account_number
LEFT JOIN rules s ON s.account_sub_type = line.account_sub_type
LEFT JOIN rules t ON t.account_type = line.account_type
LEFT JOIN rules c ON c.account_class = line.account_class
