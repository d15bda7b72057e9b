-- uses: lifecycle_rules
WITH option_rows AS (
    SELECT *, (bookable_status AND [supplier_status, tour_status, tour_option_status] = ['active', 'active', 'active'])
                  IS TRUE AS bookable
    FROM tour_option_bookable_history
), periods AS (
    SELECT variant, first_day, last_day, tour_id, user_id, is_online, update_timestamp_org AS opens,
           lead(opens) OVER (PARTITION BY variant, tour_id ORDER BY opens, user_id, is_online NULLS FIRST) AS closes
    FROM tour_history, lifecycle_rules
    UNION ALL
    SELECT variant, first_day, last_day, tour_id, NULL, bookable, binlog_timestamp AS opens,
           lead(opens) OVER (PARTITION BY variant, tour_option_id ORDER BY opens, bookable, tour_id)
    FROM option_rows, lifecycle_rules
    WHERE bookable OR unbookable_ends_period
), covered AS (
    SELECT variant, tour_id, user_id, is_online,
           first_day + unnest(range(greatest(opens::DATE, first_day) - first_day,
                                    least(closes::DATE, last_day) - first_day + 1))::INTEGER AS calendar_date
    FROM periods
), owned AS (
    SELECT variant, calendar_date, tour_id, user_id, bool_or(is_online) AS is_online FROM covered GROUP BY ALL
)
SELECT variant, calendar_date, tour_id, logged.user_id AS supplier_id,
       (logged.is_online OR options.is_online) IS TRUE AS is_online
FROM owned logged
LEFT JOIN (SELECT * FROM owned WHERE user_id IS NULL) options USING (variant, calendar_date, tour_id)
WHERE logged.user_id IS NOT NULL
