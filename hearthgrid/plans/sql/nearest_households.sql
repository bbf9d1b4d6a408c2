, lived AS (SELECT postal_code, count(*) AS households FROM households GROUP BY postal_code),
pairs AS (
  SELECT a.postal_code AS centre, b.postal_code, l.households,
         CASE WHEN a.postal_code = b.postal_code THEN 0.0 ELSE
           3959 * acos(greatest(-1.0, least(1.0,
             cos(radians(a.latitude::DOUBLE)) * cos(radians(b.latitude::DOUBLE)) * cos(radians(b.longitude::DOUBLE) - radians(a.longitude::DOUBLE))
             + sin(radians(a.latitude::DOUBLE)) * sin(radians(b.latitude::DOUBLE))))) END AS d
  FROM postal a CROSS JOIN postal b JOIN lived l ON l.postal_code = b.postal_code),
ranked AS (
  SELECT centre, row_number() OVER (PARTITION BY centre ORDER BY round(d, 2), postal_code::INT)::INT AS rank,
         postal_code, round(d, 2) AS distance, households
  FROM pairs)
SELECT * FROM ranked WHERE rank <= 5
