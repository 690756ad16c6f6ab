-- same as: general_ledger with standard_legs = corrected_legs
