SELECT day::DATE AS date_day FROM generate_series(DATE '2020-01-01', DATE '2026-12-30', INTERVAL 1 DAY) AS days(day)
