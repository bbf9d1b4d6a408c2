, c AS (
  SELECT h.email,
    (SELECT count(*) FROM appliance x WHERE x.email = h.email)::BIGINT AS appliance_count,
    (SELECT count(*) FROM power_generation x WHERE x.email = h.email)::BIGINT AS generator_count,
    h.email IN (SELECT email FROM public_utilities) AS on_grid
  FROM households h)
SELECT *, appliance_count >= 1 AND (on_grid OR generator_count >= 1) AS can_finish FROM c
