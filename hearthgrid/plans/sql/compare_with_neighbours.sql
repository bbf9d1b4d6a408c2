, homes AS (
  SELECT h.email, h.household_type, h.postal_code, p.latitude::DOUBLE AS lat, p.longitude::DOUBLE AS lon,
         coalesce((SELECT sum(btu_rating) FROM appliance a WHERE a.email = h.email), 0)::BIGINT AS btu
  FROM households h JOIN postal p USING (postal_code)),
peers AS (
  SELECT a.email, a.btu, b.btu AS other
  FROM homes a LEFT JOIN homes b ON a.email <> b.email AND a.household_type = b.household_type AND (a.postal_code = b.postal_code OR
    3959 * acos(greatest(-1.0, least(1.0, cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon) - radians(a.lon))
                                          + sin(radians(a.lat)) * sin(radians(b.lat))))) <= 25))
SELECT email, btu, count(other) AS peers, count(*) FILTER (other < btu) AS peers_below, count(*) FILTER (other = btu) AS peers_equal,
       round(avg(other), 1) AS avg_peer_btu
FROM peers GROUP BY email, btu
