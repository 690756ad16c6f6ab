SELECT own.*, up.income_account_id AS parent_income_account_id, up.expense_account_id AS parent_expense_account_id
FROM products own
LEFT JOIN products up
    ON up.source_relation = own.source_relation AND up.item_id = own.parent_item_id AND up.is_deleted IS NOT TRUE
WHERE own.is_deleted IS NOT TRUE
