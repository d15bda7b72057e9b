SELECT *, (DATE '2025-03-01' - created_at::DATE)::INTEGER AS days_since_signup FROM customers
