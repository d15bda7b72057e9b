SELECT DISTINCT ON (supplier_id) *
FROM suppliers
ORDER BY supplier_id, destination_id NULLS FIRST, supplier_name NULLS FIRST, supplier_email NULLS FIRST,
         is_verified NULLS FIRST, is_active NULLS FIRST, created_at NULLS FIRST, updated_at NULLS FIRST
