-- uses: live_accounts
SELECT a.source_relation, a.account_id::TEXT AS account_id, a.account_number, a.name AS account_name,
    a.sub_account AS is_sub_account,
    if(a.sub_account, up.account_number, a.account_number) AS parent_account_number,
    if(a.sub_account, up.fully_qualified_name, a.fully_qualified_name) AS parent_account_name,
    a.account_type, a.account_sub_type, coalesce(a.classification, known.class) AS account_class,
    if(account_class IN ('Asset', 'Liability', 'Equity'), 'balance_sheet', 'income_statement')
        AS financial_statement_helper,
    if(account_class IN ('Asset', 'Expense'), 'debit', 'credit') AS account_transaction_type,
    a.balance::DECIMAL(19, 4) AS account_current_balance,
    if(account_class = 'Asset', 1, if(financial_statement_helper = 'balance_sheet', -1, NULL)) AS multiplier,
    (a.balance * multiplier)::DECIMAL(19, 4) AS adjusted_balance
FROM live_accounts a
LEFT JOIN live_accounts up ON up.source_relation = a.source_relation AND up.account_id = a.parent_account_id
-- The account types that make up each class.
LEFT JOIN (VALUES
    ('Asset', ['Bank', 'Other Current Asset', 'Fixed Asset', 'Other Asset', 'Accounts Receivable']),
    ('Liability', ['Accounts Payable', 'Credit Card', 'Long Term Liability', 'Other Current Liability']),
    ('Equity', ['Equity']),
    ('Revenue', ['Income', 'Other Income']),
    ('Expense', ['Expense', 'Other Expense', 'Cost of Goods Sold'])
) known(class, types) ON list_contains(known.types, a.account_type)
