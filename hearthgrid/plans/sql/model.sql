-- The eleven model tables of the batch load, from the five raw tables (DuckDB).
WITH
p_map AS (
  SELECT DISTINCT Zip, City, State, Latitude, Longitude,
         ltrim(regexp_replace(Zip, '^\s+|\s+$', '', 'g'), '0') AS postal_code,
         replace(City, '''', '"') AS n_city, State AS n_state, Latitude AS n_latitude, Longitude AS n_longitude
  FROM postal_codes),
p_keys AS (
  SELECT postal_code, count(*) AS n
  FROM (SELECT DISTINCT postal_code, n_city, n_state, n_latitude, n_longitude FROM p_map WHERE postal_code IS NOT NULL)
  GROUP BY postal_code),
postal AS (
  SELECT DISTINCT m.postal_code, m.n_city AS city, m.n_state AS state, m.n_latitude AS latitude,
         m.n_longitude AS longitude
  FROM p_map m JOIN p_keys k ON k.postal_code = m.postal_code
  WHERE k.n = 1 AND regexp_full_match(m.postal_code, '[0-9]{1,5}')
    AND m.n_city IS NOT NULL AND m.n_state IS NOT NULL AND m.n_latitude IS NOT NULL AND m.n_longitude IS NOT NULL
    AND length(m.n_city) <= 50 AND length(m.n_state) <= 50),
manufacturer AS (
  SELECT DISTINCT manufacturer_name AS manufacturer FROM manufacturers WHERE manufacturer_name IS NOT NULL),
h_map AS (
  SELECT DISTINCT email, ltrim(regexp_replace(postal_code, '^\s+|\s+$', '', 'g'), '0') AS pc,
         household_type, square_footage, heating, cooling, utilities
  FROM household_records),
h_keys AS (SELECT email, count(*) AS n FROM h_map WHERE email IS NOT NULL GROUP BY email),
h_staged AS (
  SELECT m.* FROM h_map m JOIN h_keys k ON k.email = m.email
  WHERE k.n = 1 AND length(m.email) <= 250 AND m.pc IN (SELECT postal_code FROM postal)
    AND m.household_type IN ('house', 'apartment', 'townhome', 'condominium', 'modular home', 'tiny house')
    AND m.square_footage IS NOT NULL),
households AS (
  SELECT email, pc AS postal_code, household_type, square_footage, heating, cooling FROM h_staged),
public_utilities AS (
  SELECT DISTINCT email, u AS utility
  FROM (SELECT email, regexp_replace(unnest(string_split(utilities, ',')), '^\s+|\s+$', '', 'g') AS u FROM h_staged)
  WHERE u IN ('electric', 'gas', 'steam', 'liquid fuel')),
a_dist AS (SELECT DISTINCT * FROM appliance_records),
a_keys AS (
  SELECT household_email, appliance_number, count(*) AS n FROM a_dist
  WHERE household_email IS NOT NULL AND appliance_number IS NOT NULL GROUP BY household_email, appliance_number),
a_roles AS (
  SELECT d.*,
         coalesce(list_contains(r, 'air_conditioner'), false) AS is_ac,
         coalesce(list_contains(r, 'heater'), false) AS is_heater,
         coalesce(list_contains(r, 'heatpump'), false) AS is_hp
  FROM (SELECT *, list_transform(string_split(air_handler_types, ','),
                                 lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS r FROM a_dist) d),
a_staged AS (
  SELECT a.* FROM a_roles a JOIN a_keys k
    ON k.household_email = a.household_email AND k.appliance_number = a.appliance_number
  WHERE k.n = 1 AND a.household_email IN (SELECT email FROM households) AND a.btu IS NOT NULL
    AND a.manufacturer_name IN (SELECT manufacturer FROM manufacturer)
    AND (a.model IS NULL OR length(a.model) <= 250)
    AND ((a.appliance_type = 'air_handler' AND a.rpm IS NOT NULL
          AND (NOT a.is_ac OR a.eer IS NOT NULL)
          AND (NOT a.is_heater OR a.energy_source IN ('electric', 'gas', 'thermosolar'))
          AND (NOT a.is_hp OR (a.seer IS NOT NULL AND a.hspf IS NOT NULL)))
      OR (a.appliance_type = 'water_heater' AND a.tank_size IS NOT NULL
          AND a.energy_source IN ('electric', 'fuel oil', 'gas', 'heat pump')))),
appliance AS (
  SELECT household_email AS email, appliance_number, model AS model_name, manufacturer_name AS manufacturer,
         btu AS btu_rating, CASE appliance_type WHEN 'air_handler' THEN 'AirHandler' ELSE 'WaterHeater' END AS appliance_type
  FROM a_staged),
air_handler AS (
  SELECT household_email AS email, appliance_number, rpm AS fan_rpm FROM a_staged WHERE appliance_type = 'air_handler'),
air_conditioner AS (
  SELECT household_email AS email, appliance_number, eer FROM a_staged WHERE appliance_type = 'air_handler' AND is_ac),
heater AS (
  SELECT household_email AS email, appliance_number,
         CASE energy_source WHEN 'thermosolar' THEN 'solar' ELSE energy_source END AS energy_source
  FROM a_staged WHERE appliance_type = 'air_handler' AND is_heater),
heat_pump AS (
  SELECT household_email AS email, appliance_number, seer, hspf FROM a_staged WHERE appliance_type = 'air_handler' AND is_hp),
water_heater AS (
  SELECT household_email AS email, appliance_number, model AS model_name, manufacturer_name AS manufacturer,
         tank_size AS tank_gallons, temperature AS temperature_setting, energy_source
  FROM a_staged WHERE appliance_type = 'water_heater'),
g_dist AS (SELECT DISTINCT * FROM generator_records),
g_keys AS (
  SELECT household_email, power_number, count(*) AS n FROM g_dist
  WHERE household_email IS NOT NULL AND power_number IS NOT NULL GROUP BY household_email, power_number),
power_generation AS (
  SELECT g.household_email AS email, g.power_number AS power_generator_number,
         CASE g.energy_source WHEN 'wind-turbine' THEN 'wind turbine' ELSE g.energy_source END AS type,
         g.kilowatt_hours AS monthly_kwh, g.battery AS storage_kwh
  FROM g_dist g JOIN g_keys k ON k.household_email = g.household_email AND k.power_number = g.power_number
  WHERE k.n = 1 AND g.household_email IN (SELECT email FROM households) AND g.kilowatt_hours IS NOT NULL
    AND g.energy_source IN ('solar', 'wind-turbine')),
off_grid AS (SELECT * FROM households WHERE email NOT IN (SELECT email FROM public_utilities)),
busiest_postal AS (
  SELECT postal_code FROM households GROUP BY postal_code ORDER BY count(*) DESC, CAST(postal_code AS BIGINT) LIMIT 1),
busiest_state AS (
  SELECT p.state FROM households h JOIN postal p ON p.postal_code = h.postal_code
  GROUP BY p.state ORDER BY count(*) DESC, p.state LIMIT 1),
busiest_maker AS (
  SELECT manufacturer FROM appliance GROUP BY manufacturer ORDER BY count(*) DESC, manufacturer LIMIT 1)
