, nb AS (
  SELECT p1.postal_code AS centre, p2.postal_code, CASE WHEN p1.postal_code = p2.postal_code THEN 0.0 ELSE 3959 * acos(greatest(-1.0, least(1.0,
    cos(radians(p1.latitude::DOUBLE)) * cos(radians(p2.latitude::DOUBLE))
      * cos(radians(p2.longitude::DOUBLE) - radians(p1.longitude::DOUBLE))
    + sin(radians(p1.latitude::DOUBLE)) * sin(radians(p2.latitude::DOUBLE))))) END AS distance
  FROM postal p1 CROSS JOIN postal p2 WHERE p1.postal_code = (SELECT postal_code FROM busiest_postal)),
nbr AS (SELECT * FROM nb WHERE distance <= 50)
, w AS (
  SELECT n.centre, n.postal_code AS neighbour, h.email, n.distance, h.household_type, h.square_footage, h.heating, h.cooling
  FROM nbr n JOIN households h ON h.postal_code = n.centre OR h.postal_code = n.postal_code),
g AS (SELECT w.centre, pg.* FROM w JOIN power_generation pg ON pg.email = w.email),
types AS (
  SELECT centre, count(*) FILTER (WHERE household_type = 'house')::BIGINT AS house,
    count(*) FILTER (WHERE household_type = 'apartment')::BIGINT AS apartment,
    count(*) FILTER (WHERE household_type = 'townhome')::BIGINT AS townhome,
    count(*) FILTER (WHERE household_type = 'condominium')::BIGINT AS condominium,
    count(*) FILTER (WHERE household_type = 'modular home')::BIGINT AS modular_home,
    count(*) FILTER (WHERE household_type = 'tiny house')::BIGINT AS tiny_house
  FROM w GROUP BY centre),
utils AS (
  SELECT centre, string_agg(utility, ',' ORDER BY CASE utility WHEN 'electric' THEN 1 WHEN 'gas' THEN 2
                                                  WHEN 'steam' THEN 3 ELSE 4 END) AS utilities
  FROM (SELECT DISTINCT w.centre, u.utility FROM w JOIN public_utilities u ON u.email = w.email) GROUP BY centre),
common AS (
  SELECT centre, type AS common_generation, n AS type_count FROM (
    SELECT centre, type, count(*)::BIGINT AS n,
           row_number() OVER (PARTITION BY centre ORDER BY count(*) DESC, CASE type WHEN 'solar' THEN 1 ELSE 2 END) AS rn
    FROM g GROUP BY centre, type) WHERE rn = 1),
gen AS (
  SELECT centre, count(*)::BIGINT AS generation_count, round(avg(monthly_kwh))::INT AS avg_monthly_generation,
         count(storage_kwh)::BIGINT AS battery_count,
         count(*) FILTER (WHERE email NOT IN (SELECT email FROM public_utilities))::BIGINT AS off_grid_count
  FROM g GROUP BY centre),
report AS (
  SELECT w.centre AS postal_code, 50::INT AS radius, max(w.distance) AS max_distance, count(*)::BIGINT AS household_count,
    round(avg(square_footage))::INT AS avg_square_footage, round(avg(heating), 1)::DOUBLE AS avg_heating,
    round(avg(cooling), 1)::DOUBLE AS avg_cooling
  FROM w GROUP BY w.centre)
SELECT centre AS postal_code, common_generation, type_count FROM common
