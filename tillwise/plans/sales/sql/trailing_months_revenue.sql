-- uses: priced_orders
WITH rules AS (
    SELECT 'truncated' AS window_rule, max(o_orderdate) AS latest, 6 AS months_back FROM orders
    UNION ALL
    SELECT 'shifted', max(o_orderdate), if(day(max(o_orderdate)) = 1, 6, 5) FROM orders
)
SELECT window_rule, strftime(o_orderdate, '%Y-%m') AS year_month, sum(total)::DOUBLE AS revenue,
    (sum(sum(total)) OVER (PARTITION BY window_rule ORDER BY year_month))::DOUBLE AS cumulative_revenue
FROM priced_orders JOIN rules ON o_orderdate >= date_trunc('month', latest) - to_months(months_back)
GROUP BY window_rule, year_month
