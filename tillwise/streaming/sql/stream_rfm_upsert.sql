-- uses: unique_bookings
SELECT customer_id, max(created_at) AS last_order_at, count(*) AS frequency, sum(total_amount)::BIGINT AS monetary
FROM unique_bookings
WHERE payment_status = 'Success' AND customer_id IS NOT NULL
GROUP BY customer_id
