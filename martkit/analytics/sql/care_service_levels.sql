-- uses: dim_care_tickets
WITH tickets AS (
    SELECT date_trunc('month', min(created_at))::DATE AS created_month,
           ifnull(min(ticket_priority), 'medium') AS ticket_priority,
           min(first_response_seconds) AS response, min(resolution_seconds) AS resolution
    FROM dim_care_tickets
    GROUP BY ticket_id
)
SELECT created_month, ticket_priority, count(*) AS ticket_count,
       count(*) FILTER (response >= 0) AS answered_count, count(*) FILTER (resolution >= 0) AS resolved_count,
       list_sort(list(response) FILTER (response >= 0))[(answered_count * 50 + 99) // 100] AS p50_response_seconds,
       list_sort(list(response) FILTER (response >= 0))[(answered_count * 90 + 99) // 100] AS p90_response_seconds,
       avg(resolution) FILTER (resolution >= 0) AS avg_resolution_seconds
FROM tickets
GROUP BY created_month, ticket_priority
