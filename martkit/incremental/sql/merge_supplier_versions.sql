WITH winners AS (
    SELECT DISTINCT ON (supplier_id, valid_from) *, (supplier_name, supplier_email, is_verified, is_active) AS tracked
    FROM supplier_history
    WHERE valid_from IS NOT NULL
    ORDER BY supplier_name DESC NULLS LAST, supplier_email DESC NULLS LAST, is_verified DESC NULLS LAST,
             is_active DESC NULLS LAST
), openers AS (
    FROM winners QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY supplier_id ORDER BY valid_from)
)
SELECT supplier_id, (row_number() OVER versions)::INTEGER AS version_number,
       supplier_name, supplier_email, is_verified, is_active, valid_from,
       lead(valid_from, 1, TIMESTAMPTZ '9999-12-31 23:59:59+00') OVER versions AS valid_to,
       lead(false, 1, true) OVER versions AS is_current
FROM openers
WINDOW versions AS (PARTITION BY supplier_id ORDER BY valid_from)
