-- same as: general_ledger_by_period with txn_headers = earlier_headers, txn_lines = earlier_lines
