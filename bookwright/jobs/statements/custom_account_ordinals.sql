-- uses: general_ledger_by_period
WITH rules AS (SELECT * FROM report_rules WHERE rule_set = 'ordinal')
SELECT line.* REPLACE (coalesce(n.ordinal, s.ordinal, t.ordinal, c.ordinal) AS account_ordinal)
FROM general_ledger_by_period line
LEFT JOIN rules n ON n.account_number = line.account_number
LEFT JOIN rules s ON s.account_sub_type = line.account_sub_type
LEFT JOIN rules t ON t.account_type = line.account_type
LEFT JOIN rules c ON c.account_class = line.account_class
