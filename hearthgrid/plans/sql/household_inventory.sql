SELECT h.email, p.state, h.household_type,
  h.email IN (SELECT email FROM public_utilities) AS on_grid,
  (SELECT count(*) FROM air_handler x WHERE x.email = h.email)::BIGINT AS air_handlers,
  (SELECT count(*) FROM water_heater x WHERE x.email = h.email)::BIGINT AS water_heaters,
  (SELECT count(*) FROM power_generation x WHERE x.email = h.email)::BIGINT AS generators,
  (SELECT sum(monthly_kwh) FROM power_generation x WHERE x.email = h.email)::BIGINT AS monthly_kwh,
  (SELECT sum(storage_kwh) FROM power_generation x WHERE x.email = h.email)::BIGINT AS storage_kwh
FROM households h LEFT JOIN postal p ON p.postal_code = h.postal_code
