SELECT email, postal_code, household_type, square_footage, heating, cooling FROM households
