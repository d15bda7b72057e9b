-- uses: stage_bookings
SELECT signup_month, signup_source, date_diff('month', signup_month, checkout_at::DATE)::INTEGER AS months_since_signup,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       sum(ifnull(total_price_in_cents, 0))::BIGINT AS net_in_cents
FROM stage_bookings JOIN (
    SELECT customer_id, date_trunc('month', created_at)::DATE AS signup_month, signup_source,
           count(*) OVER (PARTITION BY signup_month, signup_source) AS cohort_size
    FROM customers
) USING (customer_id)
WHERE NOT is_cancelled AND checkout_at::DATE >= signup_month
GROUP BY signup_month, signup_source, months_since_signup, cohort_size
