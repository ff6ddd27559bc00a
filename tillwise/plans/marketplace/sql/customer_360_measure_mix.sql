-- uses: customer_360
SELECT dimension, number::VARCHAR AS value, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS percent
FROM customer_360 UNPIVOT (number FOR dimension IN (total_order, recency_days, health_beauty_items, commented_orders))
GROUP BY dimension, number
