SELECT email, appliance_number, fan_rpm FROM air_handler
