-- uses: online_days_by_variant
SELECT * EXCLUDE (variant) FROM online_days_by_variant WHERE variant = 'standard'
