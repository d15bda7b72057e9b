-- uses: stage_suppliers
SELECT tours.* RENAME (is_active AS is_tour_active, created_at AS tour_created_at, updated_at AS tour_updated_at),
       supplier_name, is_verified AS is_supplier_verified, stage_suppliers.is_active AS is_supplier_active,
       destination_name, destination_country, destination_continent
FROM tours
LEFT JOIN destinations USING (destination_id)
LEFT JOIN stage_suppliers USING (supplier_id)
