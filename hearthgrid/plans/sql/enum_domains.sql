, d(domain, value, ordinal) AS (VALUES
  ('household_type', 'house', 1), ('household_type', 'apartment', 2), ('household_type', 'townhome', 3),
  ('household_type', 'condominium', 4), ('household_type', 'modular home', 5), ('household_type', 'tiny house', 6),
  ('utility', 'electric', 1), ('utility', 'gas', 2), ('utility', 'steam', 3), ('utility', 'liquid fuel', 4),
  ('appliance_type', 'AirHandler', 1), ('appliance_type', 'WaterHeater', 2),
  ('heater_energy_source', 'electric', 1), ('heater_energy_source', 'gas', 2), ('heater_energy_source', 'solar', 3),
  ('water_heater_energy_source', 'electric', 1), ('water_heater_energy_source', 'fuel oil', 2),
  ('water_heater_energy_source', 'gas', 3), ('water_heater_energy_source', 'heat pump', 4),
  ('generation_type', 'solar', 1), ('generation_type', 'wind turbine', 2)),
v AS (
  SELECT 'household_type' AS domain, household_type AS value FROM households
  UNION ALL SELECT 'utility', utility FROM public_utilities
  UNION ALL SELECT 'appliance_type', appliance_type FROM appliance
  UNION ALL SELECT 'heater_energy_source', energy_source FROM heater
  UNION ALL SELECT 'water_heater_energy_source', energy_source FROM water_heater
  UNION ALL SELECT 'generation_type', type FROM power_generation)
SELECT d.domain, d.value, d.ordinal::INT AS ordinal,
  (SELECT count(*) FROM v WHERE v.domain = d.domain AND v.value = d.value)::BIGINT AS rows
FROM d
