-- uses: account_months, retained_earnings
SELECT *,
    coalesce(list_position(['Asset', 'Liability', 'Equity'], account_class),
        list_position(['Revenue', 'Expense'], account_class)) AS account_ordinal
FROM (SELECT * FROM account_months UNION ALL BY NAME SELECT * FROM retained_earnings)
