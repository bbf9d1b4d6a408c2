, v AS (
  SELECT 'household_records.household_type' AS column_name, household_type AS value FROM household_records
  WHERE household_type NOT IN ('house', 'apartment', 'townhome', 'condominium', 'modular home', 'tiny house')
  UNION ALL
  SELECT 'household_records.utilities', e FROM (
    SELECT DISTINCT rid, e FROM (SELECT row_number() OVER () AS rid,
      unnest(list_transform(string_split(utilities, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS e FROM household_records))
  WHERE e <> '' AND e NOT IN ('electric', 'gas', 'steam', 'liquid fuel')
  UNION ALL
  SELECT 'appliance_records.appliance_type', appliance_type FROM appliance_records
  WHERE appliance_type NOT IN ('air_handler', 'water_heater')
  UNION ALL
  SELECT 'appliance_records.air_handler_types', e FROM (
    SELECT DISTINCT rid, e FROM (SELECT row_number() OVER () AS rid,
      unnest(list_transform(string_split(air_handler_types, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS e FROM appliance_records))
  WHERE e <> '' AND e NOT IN ('air_conditioner', 'heater', 'heatpump')
  UNION ALL
  SELECT 'appliance_records.energy_source', energy_source FROM appliance_records
  WHERE appliance_type = 'air_handler' AND energy_source NOT IN ('electric', 'gas', 'thermosolar')
  UNION ALL
  SELECT 'appliance_records.energy_source', energy_source FROM appliance_records
  WHERE appliance_type = 'water_heater' AND energy_source NOT IN ('electric', 'fuel oil', 'gas', 'heat pump')
  UNION ALL
  SELECT 'generator_records.energy_source', energy_source FROM generator_records
  WHERE energy_source NOT IN ('solar', 'wind-turbine'))
SELECT column_name, value, count(*)::BIGINT AS rows FROM v WHERE value IS NOT NULL GROUP BY column_name, value
