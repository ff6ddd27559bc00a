-- uses: complete_orders
WITH counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY customer_unique_id, order_month) AS in_month,
        count(*) OVER (PARTITION BY customer_unique_id, day_of_week) AS on_day,
        count(*) OVER (PARTITION BY customer_unique_id, day_part) AS in_day_part,
        count(*) OVER (PARTITION BY customer_unique_id, payment_type) AS paid_so,
        count(*) OVER (PARTITION BY customer_unique_id, category) AS in_category
    FROM complete_orders
)
SELECT customer_unique_id,
    first(order_month ORDER BY in_month DESC, order_month) AS usual_month,
    first(dayname(purchased_at) ORDER BY on_day DESC, day_of_week) AS usual_day,
    first(day_part ORDER BY in_day_part DESC, day_part) AS usual_day_part,
    first(payment_type ORDER BY paid_so DESC, payment_type) AS preferred_payment_type,
    count(DISTINCT category) AS category_count,
    first(category ORDER BY in_category DESC, category) AS preferred_category,
    (sum(item_count) FILTER (category = 'health_beauty'))::BIGINT AS health_beauty_items
FROM counted
GROUP BY customer_unique_id
