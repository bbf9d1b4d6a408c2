SELECT a.manufacturer,
  count(*) FILTER (WHERE a.appliance_type = 'AirHandler')::BIGINT AS air_handlers,
  count(*) FILTER (WHERE a.appliance_type = 'WaterHeater')::BIGINT AS water_heaters,
  count(ac.email)::BIGINT AS air_conditioners, count(ht.email)::BIGINT AS heaters, count(hp.email)::BIGINT AS heat_pumps
FROM appliance a
LEFT JOIN air_conditioner ac ON ac.email = a.email AND ac.appliance_number = a.appliance_number
LEFT JOIN heater ht ON ht.email = a.email AND ht.appliance_number = a.appliance_number
LEFT JOIN heat_pump hp ON hp.email = a.email AND hp.appliance_number = a.appliance_number
WHERE a.manufacturer = (SELECT manufacturer FROM busiest_maker)
GROUP BY a.manufacturer
