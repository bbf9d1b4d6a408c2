SELECT * FROM (VALUES
  ('postal', (SELECT count(*) FROM postal)), ('manufacturer', (SELECT count(*) FROM manufacturer)),
  ('households', (SELECT count(*) FROM households)), ('public_utilities', (SELECT count(*) FROM public_utilities)),
  ('appliance', (SELECT count(*) FROM appliance)), ('air_handler', (SELECT count(*) FROM air_handler)),
  ('air_conditioner', (SELECT count(*) FROM air_conditioner)), ('heater', (SELECT count(*) FROM heater)),
  ('heat_pump', (SELECT count(*) FROM heat_pump)), ('water_heater', (SELECT count(*) FROM water_heater)),
  ('power_generation', (SELECT count(*) FROM power_generation))) AS t(table_name, rows)
