SELECT supplier_id, count(*) AS version_count,
       count(*) FILTER (valid_to = TIMESTAMPTZ '9999-12-31 23:59:59+00') AS current_versions,
       count(*) FILTER (valid_from IS NULL OR valid_to IS NULL) AS unbounded_versions,
       count(*) FILTER (valid_from > valid_to) AS reversed_versions,
       count(*) FILTER (valid_from < valid_to AND sharing > 1) AS overlapping_versions,
       reversed_versions = 0 AND overlapping_versions = 0 AND current_versions <= 1 AS is_valid
FROM (
    SELECT *, (SELECT count(*)
               FROM supplier_history other
               WHERE other.supplier_id = own.supplier_id AND other.valid_from < other.valid_to
                 AND greatest(own.valid_from, other.valid_from) < least(own.valid_to, other.valid_to)) AS sharing
    FROM supplier_history own
)
GROUP BY supplier_id
