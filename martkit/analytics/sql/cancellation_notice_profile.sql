-- uses: booking_cancellation_timing
SELECT tour_category,
       CASE WHEN notice IS NULL THEN 'unknown' WHEN notice > 30 THEN 'over_30' WHEN notice > 7 THEN '8_to_30'
            WHEN notice > 0 THEN '1_to_7' WHEN notice = 0 THEN 'same_day' ELSE 'after_travel' END AS notice_band,
       count(*) AS cancelled_bookings, sum(ifnull(total_price_in_cents, 0))::BIGINT AS lost_in_cents,
       count(*) / sum(count(*)) OVER (PARTITION BY tour_category) AS share_of_category
FROM (SELECT *, days_before_travel_cancelled AS notice FROM booking_cancellation_timing)
LEFT JOIN tours USING (tour_id)
WHERE first_cancelled_at IS NOT NULL
GROUP BY tour_category, notice_band
