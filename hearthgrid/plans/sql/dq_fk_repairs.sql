, lost AS (
  SELECT 'appliance_records.household_email' AS relation, household_email AS value FROM appliance_records
  WHERE household_email NOT IN (SELECT email FROM household_records)
  UNION ALL
  SELECT 'appliance_records.manufacturer_name', manufacturer_name FROM appliance_records
  WHERE manufacturer_name NOT IN (SELECT manufacturer_name FROM manufacturers)
  UNION ALL
  SELECT 'generator_records.household_email', household_email FROM generator_records
  WHERE household_email NOT IN (SELECT email FROM household_records)),
parents AS (
  SELECT DISTINCT 'household_email' AS kind, email AS parent FROM household_records
  UNION ALL
  SELECT DISTINCT 'manufacturer_name', manufacturer_name FROM manufacturers),
grouped AS (SELECT relation, value, count(*) AS n FROM lost GROUP BY ALL)
SELECT relation, value, any_value(n) AS rows, count(parent) AS candidates,
       CASE WHEN count(parent) = 1 THEN min(parent) END AS suggestion
FROM grouped LEFT JOIN parents
  ON kind = split_part(relation, '.', 2)
 AND lower(trim(regexp_replace(parent, '[ \t\n\r]+', ' ', 'g'))) = lower(trim(regexp_replace(value, '[ \t\n\r]+', ' ', 'g')))
GROUP BY relation, value
