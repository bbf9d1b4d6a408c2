, j AS (
  SELECT p.state, h.email, w.energy_source, w.tank_gallons, w.temperature_setting, a.btu_rating
  FROM households h JOIN postal p ON p.postal_code = h.postal_code
  LEFT JOIN water_heater w ON w.email = h.email
  LEFT JOIN appliance a ON a.email = h.email)
, s AS (
  SELECT  energy_source,
         round_even(min(tank_gallons), 0)::INT AS min_tank_size, round_even(avg(tank_gallons), 0)::INT AS avg_tank_size,
         round_even(max(tank_gallons), 0)::INT AS max_tank_size,
         round(min(temperature_setting), 1)::DOUBLE AS min_temperature,
         round(avg(temperature_setting), 1)::DOUBLE AS avg_temperature,
         round(max(temperature_setting), 1)::DOUBLE AS max_temperature
  FROM j WHERE energy_source IS NOT NULL AND state = (SELECT state FROM busiest_state) GROUP BY  energy_source)
SELECT d.energy_source, s.min_tank_size, s.avg_tank_size, s.max_tank_size, s.min_temperature,
       s.avg_temperature, s.max_temperature
FROM (SELECT DISTINCT energy_source FROM water_heater) d LEFT JOIN s ON s.energy_source = d.energy_source
