-- uses: booking_milestones
SELECT * FROM booking_milestones
