SELECT email, appliance_number, model_name, manufacturer, tank_gallons, temperature_setting, energy_source FROM water_heater
