, nb AS (
  SELECT p1.postal_code AS centre, p2.postal_code, CASE WHEN p1.postal_code = p2.postal_code THEN 0.0 ELSE 3959 * acos(greatest(-1.0, least(1.0,
    cos(radians(p1.latitude::DOUBLE)) * cos(radians(p2.latitude::DOUBLE))
      * cos(radians(p2.longitude::DOUBLE) - radians(p1.longitude::DOUBLE))
    + sin(radians(p1.latitude::DOUBLE)) * sin(radians(p2.latitude::DOUBLE))))) END AS distance
  FROM postal p1 CROSS JOIN postal p2 WHERE p1.postal_code = (SELECT postal_code FROM busiest_postal)),
nbr AS (SELECT * FROM nb WHERE distance <= 50)
SELECT centre, postal_code, distance FROM nbr
