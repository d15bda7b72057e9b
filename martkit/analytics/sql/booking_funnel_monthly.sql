-- uses: booking_milestones
SELECT * EXCLUDE (waits), waits[(len(waits) * 50 + 99) // 100] AS p50_wait_seconds,
       waits[(len(waits) * 90 + 99) // 100] AS p90_wait_seconds
FROM (
    SELECT date_trunc('month', pending_at)::DATE AS pending_month, count(*) AS pending_count,
           count(confirmed_at) AS confirmed_count, count(cancellation_requested_at) AS requested_count,
           count(cancelled_at) AS cancelled_count,
           list_sort(list(seconds_pending_to_confirmed) FILTER (is_confirmed)) AS waits
    FROM booking_milestones
    WHERE pending_at IS NOT NULL
    GROUP BY ALL
)
