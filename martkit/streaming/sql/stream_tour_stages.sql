-- uses: dim_tour_lifecycle_stage
SELECT * FROM dim_tour_lifecycle_stage
