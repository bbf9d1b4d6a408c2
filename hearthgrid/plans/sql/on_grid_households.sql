SELECT email, count(DISTINCT utility)::BIGINT AS utility_count FROM public_utilities
WHERE email IN (SELECT email FROM households) GROUP BY email
