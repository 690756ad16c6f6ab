-- same as: account_months with standard_legs = corrected_legs
