-- uses: stage_care_tickets
SELECT * EXCLUDE (unreadable_columns),
       (floor(epoch(first_response_at)) - floor(epoch(created_at)))::BIGINT AS first_response_seconds,
       (floor(epoch(resolved_at)) - floor(epoch(created_at)))::BIGINT AS resolution_seconds,
       ticket_status = 'resolved' AS is_resolved
FROM stage_care_tickets
