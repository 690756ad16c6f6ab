-- same as: signed_legs with standard_legs = corrected_legs
