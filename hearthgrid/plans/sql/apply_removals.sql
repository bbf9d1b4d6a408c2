, f AS (SELECT DISTINCT target, email, number FROM removal_forms)
SELECT f.target, f.email, f.number FROM f
WHERE (f.target = 'appliance' AND EXISTS (SELECT 1 FROM appliance a WHERE a.email = f.email AND a.appliance_number = f.number))
   OR (f.target = 'generator' AND EXISTS (SELECT 1 FROM power_generation g WHERE g.email = f.email AND g.power_generator_number = f.number))
