SELECT user_id AS supplier_id, company_name AS supplier_name,
       format('supplier_{}@redacted.example', user_id) AS supplier_email, destination_id,
       (account_status = 'active') IS TRUE AS is_active
FROM supplier_accounts
JOIN (SELECT DISTINCT supplier_id AS user_id, destination_id FROM tours) USING (user_id)
SEMI JOIN destinations USING (destination_id)
