SELECT email, appliance_number, energy_source FROM heater
