-- uses: complete_orders
SELECT customer_unique_id,
    avg(item_count) AS avg_items,
    if(avg_items >= 5, 'many', 'few') AS items_status,
    avg(product_weight_g) AS avg_weight_g,
    stddev_samp(product_weight_g) AS std_weight_g,
    avg(order_value) AS avg_order_value,
    CASE
        WHEN sum(order_value - 2500) >= 0 THEN 'expensive'
        WHEN sum(order_value - 1000) > 0 THEN 'normal'
        ELSE 'cheap'
    END AS value_type,
    stddev_samp(order_value) AS std_order_value
FROM complete_orders
GROUP BY customer_unique_id
