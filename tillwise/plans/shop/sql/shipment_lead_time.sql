-- uses: unique_bookings
SELECT floor(epoch(shipment_date_limit - created_at) / 86400)::INT AS lead_days, count(*) AS bookings
FROM unique_bookings
WHERE shipment_date_limit IS NOT NULL
GROUP BY ALL
