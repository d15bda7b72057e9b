-- uses: tour_runs_by_variant
SELECT * EXCLUDE (variant) FROM tour_runs_by_variant WHERE variant = 'standard'
