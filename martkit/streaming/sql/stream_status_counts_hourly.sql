SELECT date_trunc('hour', changed_at) AS hour_start, booking_status, count(*) AS message_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_count,
       max(micros // 1000000 - (micros % 1000000 < 0)::INTEGER) AS max_delay_seconds
FROM (SELECT *, epoch_us(received_at) - epoch_us(changed_at) AS micros FROM booking_status_history)
WHERE changed_at IS NOT NULL
GROUP BY ALL
