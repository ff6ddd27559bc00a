-- uses: customer_360, complete_orders
WITH cells AS (
    SELECT dimension, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_360) UNPIVOT (value FOR dimension IN (
        order_frequency, activity_status, items_status, usual_month, usual_day, usual_day_part, value_type,
        preferred_payment_type, category_count, preferred_category, satisfaction_level, growth_status
    ))
    UNION ALL
    SELECT 'payment_type', payment_type FROM complete_orders
)
SELECT dimension, value, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS percent
FROM cells
GROUP BY dimension, value
