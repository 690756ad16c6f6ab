-- same as: operational_rows with txn_headers = earlier_headers, txn_lines = earlier_lines
