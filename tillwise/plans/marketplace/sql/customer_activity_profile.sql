-- uses: complete_orders
SELECT customer_unique_id,
    first(customer_state ORDER BY item_count DESC, order_id) AS address_state,
    first(customer_city ORDER BY item_count DESC, order_id) AS address_city,
    min(purchased_at) AS first_purchase,
    max(purchased_at) AS last_purchase,
    count(*) AS total_order,
    if(total_order <= 3, 'few', 'many') AS order_frequency,
    floor(epoch(last_purchase - first_purchase) / 86400)::INT AS span_days,
    span_days / total_order AS days_per_order,
    CASE
        WHEN days_per_order BETWEEN 1 AND 120 THEN 'active'
        WHEN days_per_order > 120 THEN 'passive I'
        ELSE 'passive II'
    END AS activity_status,
    floor(epoch(max(max(purchased_at)) OVER () - last_purchase) / 86400)::INT AS recency_days
FROM complete_orders
GROUP BY customer_unique_id
