SELECT email, appliance_number, model_name, manufacturer, btu_rating, appliance_type FROM appliance
