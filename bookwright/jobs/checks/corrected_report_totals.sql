-- same as: monthly_report_totals with standard_legs = corrected_legs, retained_earnings = company_earnings
