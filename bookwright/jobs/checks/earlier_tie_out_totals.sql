-- same as: tie_out_totals with txn_headers = earlier_headers, txn_lines = earlier_lines
