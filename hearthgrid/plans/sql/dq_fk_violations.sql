SELECT 'household_records.postal_code' AS relation, ltrim(regexp_replace(postal_code, '^\s+|\s+$', '', 'g'), '0') AS value, count(*)::BIGINT AS rows
FROM household_records WHERE postal_code IS NOT NULL
  AND ltrim(regexp_replace(postal_code, '^\s+|\s+$', '', 'g'), '0') NOT IN (SELECT ltrim(regexp_replace(Zip, '^\s+|\s+$', '', 'g'), '0') FROM postal_codes WHERE Zip IS NOT NULL) GROUP BY value
UNION ALL
SELECT 'appliance_records.household_email', household_email, count(*) FROM appliance_records
WHERE household_email IS NOT NULL AND household_email NOT IN (SELECT email FROM household_records WHERE email IS NOT NULL)
GROUP BY household_email
UNION ALL
SELECT 'appliance_records.manufacturer_name', manufacturer_name, count(*) FROM appliance_records
WHERE manufacturer_name IS NOT NULL
  AND manufacturer_name NOT IN (SELECT manufacturer_name FROM manufacturers WHERE manufacturer_name IS NOT NULL)
GROUP BY manufacturer_name
UNION ALL
SELECT 'generator_records.household_email', household_email, count(*) FROM generator_records
WHERE household_email IS NOT NULL AND household_email NOT IN (SELECT email FROM household_records WHERE email IS NOT NULL)
GROUP BY household_email
