-- same as: cash_flow_statement with standard_legs = corrected_legs, retained_earnings = company_earnings
