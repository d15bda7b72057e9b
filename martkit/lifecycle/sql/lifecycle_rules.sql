-- The two variants of the lifecycle: the standard one, and the backfill over all years.
SELECT * FROM (VALUES ('standard', DATE '2024-01-01', DATE '2024-12-31', false),
                      ('all_years', DATE '2020-01-01', DATE '2025-02-28', true))
    AS rules(variant, first_day, last_day, unbookable_ends_period)
