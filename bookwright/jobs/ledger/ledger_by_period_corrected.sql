-- same as: general_ledger_by_period with standard_legs = corrected_legs, retained_earnings = company_earnings
