-- uses: unique_clicks, unique_bookings
SELECT dimension, value, count(DISTINCT customer_id) AS customers,
    count(*) FILTER (event_name = 'ADD_TO_CART') AS add_to_cart_events,
    count(*) FILTER (event_name = 'BOOKING') AS booking_events,
    booking_events / nullif(add_to_cart_events, 0) AS checkout_rate
FROM (SELECT * FROM shop_customers UNPIVOT (value FOR dimension IN (gender, home_location)))
LEFT JOIN unique_bookings USING (customer_id)
LEFT JOIN unique_clicks USING (session_id)
GROUP BY dimension, value
