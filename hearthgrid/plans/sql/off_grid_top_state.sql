SELECT p.state, count(*)::BIGINT AS off_grid_households
FROM off_grid o JOIN postal p ON p.postal_code = o.postal_code GROUP BY p.state
ORDER BY off_grid_households DESC, state LIMIT 1
