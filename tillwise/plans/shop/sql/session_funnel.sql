WITH entries AS (
    SELECT session_id, date_trunc('month', event_time)::DATE AS start_month,
        coalesce(traffic_source, 'unknown') AS entry_source,
        min(event_time) FILTER (event_name = 'ADD_TO_CART') OVER (PARTITION BY session_id) AS first_cart
    FROM click_stream
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) = 1
), steps AS (
    SELECT *,
        (
            SELECT epoch(min(event_time) - first_cart) FROM click_stream AS events
            WHERE events.session_id = entries.session_id AND event_name = 'BOOKING' AND event_time >= first_cart
        ) AS seconds,
        session_id IN (SELECT session_id FROM shop_transactions WHERE payment_status = 'Success') AS paid
    FROM entries
)
SELECT start_month, entry_source, count(*) AS sessions, count(first_cart) AS cart_sessions,
    count(seconds) AS booked_sessions, count(seconds) FILTER (paid) AS paid_sessions,
    (cart_sessions - booked_sessions) / nullif(cart_sessions, 0) AS abandonment_rate,
    median(seconds) AS median_checkout_seconds
FROM steps
GROUP BY start_month, entry_source
