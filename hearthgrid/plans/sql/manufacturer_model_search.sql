SELECT manufacturer, model_name,
  coalesce(contains(lower(manufacturer), 'pro'), false) AS manufacturer_match,
  coalesce(contains(lower(model_name), 'pro'), false) AS model_match
FROM appliance WHERE upper(manufacturer) LIKE '%PRO%' OR upper(model_name) LIKE '%PRO%'
