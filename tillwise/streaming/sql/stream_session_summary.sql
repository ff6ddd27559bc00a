-- uses: unique_clicks
SELECT session_id, min(event_time) AS first_event, max(event_time) AS last_event,
    (epoch_us(last_event) - epoch_us(first_event)) / 1e6 AS duration_seconds,
    count(*) AS events,
    count(*) FILTER (event_name = 'ADD_TO_CART') AS add_to_cart_events,
    count(*) FILTER (event_name = 'BOOKING') AS booking_events,
    first(traffic_source ORDER BY event_time, event_id) AS entry_source
FROM unique_clicks
GROUP BY session_id
