-- uses: unique_bookings
SELECT date_trunc('month', created_at)::DATE AS snapshot_month, *
FROM unique_bookings
WHERE customer_id IS NOT NULL
