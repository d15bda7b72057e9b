WITH periods AS (
    SELECT tour_id, tour_option_id, binlog_timestamp AS opens,
           lead(binlog_timestamp, 1, TIMESTAMPTZ '2025-03-01 00:00:00+00')
               OVER (PARTITION BY tour_id, tour_option_id ORDER BY binlog_timestamp) AS closes,
           bool_or(bookable_status
                   AND [supplier_status, tour_status, tour_option_status] = ['active', 'active', 'active']) AS bookable
    FROM tour_option_bookable_history
    WHERE binlog_timestamp < TIMESTAMPTZ '2025-03-01 00:00:00+00'
    GROUP BY tour_id, tour_option_id, binlog_timestamp
    QUALIFY bookable
), starts AS (
    SELECT DISTINCT tour_id, opens AS bookable_from
    FROM periods p
    WHERE NOT EXISTS (FROM periods o WHERE o.tour_id = p.tour_id AND o.opens < p.opens AND o.closes >= p.opens)
)
SELECT periods.tour_id, bookable_from, max(closes) AS bookable_to, count(DISTINCT tour_option_id) AS option_count,
       max(closes) = TIMESTAMPTZ '2025-03-01 00:00:00+00' AS is_open
FROM periods ASOF JOIN starts ON starts.tour_id = periods.tour_id AND opens >= bookable_from
GROUP BY ALL
