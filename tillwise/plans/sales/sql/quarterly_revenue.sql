-- uses: priced_orders
WITH quarters AS (
    SELECT year(o_orderdate)::INT AS order_year, 'Q' || quarter(o_orderdate) AS order_quarter, sum(total) AS total
    FROM priced_orders
    WHERE o_orderdate IS NOT NULL
    GROUP BY ALL
)
SELECT order_year, order_quarter, total::DOUBLE AS revenue,
    (sum(total) OVER in_order)::DOUBLE AS cumulative_revenue,
    round(10000 * (total - lag(total) OVER in_order) / nullif(lag(total) OVER in_order, 0)) / 100
        AS percent_change
FROM quarters
WINDOW in_order AS (ORDER BY order_year, order_quarter)
