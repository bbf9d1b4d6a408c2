, f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) AS copy FROM household_forms) WHERE copy = 1),
c AS (
  SELECT f.*, ltrim(regexp_replace(postal, '^\s+|\s+$', '', 'g'), '0') AS pc,
    email IN (SELECT email FROM households) AS registered,
    coalesce(ltrim(regexp_replace(postal, '^\s+|\s+$', '', 'g'), '0') IN (SELECT postal_code FROM postal), false) AS postal_ok,
    coalesce(regexp_full_match(trim(square_footage), '[+-]?[0-9]+')
             AND TRY_CAST(trim(square_footage) AS INTEGER) IS NOT NULL, false) AS size_ok,
    (no_heat OR coalesce(regexp_full_match(trim(thermostat_heating), '[+-]?[0-9]+')
                         AND TRY_CAST(trim(thermostat_heating) AS INTEGER) IS NOT NULL, false))
    AND (no_cooling OR coalesce(regexp_full_match(trim(thermostat_cooling), '[+-]?[0-9]+')
                               AND TRY_CAST(trim(thermostat_cooling) AS INTEGER) IS NOT NULL, false)) AS temp_ok
  FROM f),
o AS (
  SELECT c.*, min(CASE WHEN NOT registered AND postal_ok AND size_ok AND temp_ok THEN seq END)
              OVER (PARTITION BY email) AS first_ok FROM c)
SELECT seq, email, CASE WHEN registered OR seq > first_ok THEN 'email_exists'
  WHEN NOT postal_ok THEN 'unknown_postal' WHEN NOT size_ok THEN 'bad_square_footage'
  WHEN NOT temp_ok THEN 'bad_temperature' ELSE 'accepted' END AS status
FROM o
