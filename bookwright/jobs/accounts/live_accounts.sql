SELECT * FROM accounts WHERE is_deleted IS NOT TRUE
