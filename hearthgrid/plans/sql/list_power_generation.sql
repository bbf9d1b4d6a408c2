SELECT email, power_generator_number, type, monthly_kwh, storage_kwh FROM power_generation
