SELECT email, appliance_number, eer FROM air_conditioner
