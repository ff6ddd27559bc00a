-- uses: complete_orders
WITH categories AS (
    SELECT order_year, category, count(*) AS category_orders,
        (rank() OVER (PARTITION BY order_year ORDER BY count(*) DESC))::INT AS category_rank
    FROM complete_orders
    GROUP BY order_year, category
)
SELECT order_year, category, customer_state, count(*) AS state_orders, category_orders, category_rank
FROM complete_orders JOIN categories USING (order_year, category)
GROUP BY ALL
