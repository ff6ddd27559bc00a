-- uses: complete_orders
SELECT category,
    count(*) FILTER (order_year = 2016) AS orders_2016,
    count(*) FILTER (order_year = 2017) AS orders_2017,
    count(*) FILTER (order_year = 2018) AS orders_2018,
    orders_2017 - orders_2016 AS delta_2017,
    orders_2018 - orders_2017 AS delta_2018
FROM complete_orders
GROUP BY category
