SELECT a.email, a.appliance_number, a.appliance_type, a.manufacturer, a.model_name, a.btu_rating,
  EXISTS (SELECT 1 FROM air_conditioner x WHERE x.email = a.email AND x.appliance_number = a.appliance_number) AS is_air_conditioner,
  EXISTS (SELECT 1 FROM heater x WHERE x.email = a.email AND x.appliance_number = a.appliance_number) AS is_heater,
  EXISTS (SELECT 1 FROM heat_pump x WHERE x.email = a.email AND x.appliance_number = a.appliance_number) AS is_heat_pump
FROM appliance a
