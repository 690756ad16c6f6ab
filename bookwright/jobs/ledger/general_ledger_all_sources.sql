-- same as: general_ledger with standard_legs = post_all_documents
