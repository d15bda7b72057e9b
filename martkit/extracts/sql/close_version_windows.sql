WITH numbered AS (
    SELECT tour_id,
           row_number() OVER (PARTITION BY tour_id ORDER BY update_timestamp_org, user_id, is_online NULLS FIRST)
               ::INTEGER AS version_number,
           user_id AS supplier_id, is_online, update_timestamp_org AS valid_from
    FROM tour_history
)
SELECT own.*, ifnull(later.valid_from, TIMESTAMPTZ '9999-12-31 23:59:59+00') AS valid_to
FROM numbered own
LEFT JOIN numbered later ON later.tour_id = own.tour_id AND later.version_number = own.version_number + 1
