SELECT md5(supplier_id || '-' || place) AS supplier_version_id,
       * EXCLUDE (account_status, deactivation_reason_id, place),
       valid_to IS NOT DISTINCT FROM TIMESTAMPTZ '9999-12-31 23:59:59+00' AS is_current_version,
       place::INTEGER AS version_number
FROM (
    SELECT *, row_number() OVER versions AS place
    FROM supplier_history
    WINDOW versions AS (
        PARTITION BY supplier_id
        ORDER BY valid_from NULLS FIRST, valid_to NULLS LAST, supplier_name NULLS FIRST, supplier_email NULLS FIRST,
                 destination_id NULLS FIRST, is_verified NULLS FIRST, is_active NULLS FIRST, operation NULLS FIRST)
)
