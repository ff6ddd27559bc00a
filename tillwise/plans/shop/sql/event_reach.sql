-- uses: event_mix
SELECT event_name, events, event_percent, count(DISTINCT customer_id) AS customers,
    100 * customers / nullif((SELECT count(*) FROM shop_customers), 0) AS customer_percent
FROM event_mix
JOIN (SELECT DISTINCT event_name, session_id FROM click_stream) USING (event_name)
LEFT JOIN shop_transactions USING (session_id)
GROUP BY event_name, events, event_percent
