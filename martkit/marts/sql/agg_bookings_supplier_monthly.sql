-- uses: booking_contributions
SELECT checkout_month, supplier_id, sum(COLUMNS('^adds_(.*)'))::BIGINT AS "\1",
       sum(supplier_payout_in_cents)::BIGINT AS total_supplier_payout_in_cents
FROM booking_contributions
GROUP BY ALL
