WITH readable AS (
    SELECT DISTINCT text, try_cast(text AS TIMESTAMPTZ) AS instant
    FROM (SELECT unnest([created_at, first_response_at, resolved_at]) AS text FROM care_tickets)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)')
      AND NOT starts_with(text, '0000')
)
SELECT t.* REPLACE (c.instant AS created_at, f.instant AS first_response_at, r.instant AS resolved_at),
       nullif(concat_ws(',',
           if(t.created_at <> '' AND c.instant IS NULL, 'created_at', NULL),
           if(t.first_response_at <> '' AND f.instant IS NULL, 'first_response_at', NULL),
           if(t.resolved_at <> '' AND r.instant IS NULL, 'resolved_at', NULL)), '') AS unreadable_columns
FROM care_tickets t
LEFT JOIN readable c ON c.text = t.created_at
LEFT JOIN readable f ON f.text = t.first_response_at
LEFT JOIN readable r ON r.text = t.resolved_at
