SELECT user_id AS supplier_id, date_of_registration::DATE AS registered_on
FROM supplier_accounts
WHERE user_type = 'supplier' AND registered_on IS NOT NULL AND (company_name ILIKE '%ownbrand%') IS NOT TRUE
