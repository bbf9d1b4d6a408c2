SELECT email, appliance_number, seer, hspf FROM heat_pump
