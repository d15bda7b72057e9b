-- uses: dim_suppliers_history
SELECT DISTINCT ON (booking_id) booking_id, bookings.supplier_id, checkout_at,
       count(version_number) OVER (PARTITION BY booking_id) AS candidate_versions,
       supplier_version_id, version_number, supplier_name, is_verified, is_active
FROM bookings
LEFT JOIN dim_suppliers_history version
       ON version.supplier_id = bookings.supplier_id
      AND checkout_at >= ifnull(valid_from, '-infinity') AND checkout_at < ifnull(valid_to, 'infinity')
ORDER BY version_number DESC
