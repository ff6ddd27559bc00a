WITH item AS (
    SELECT * FROM market_items JOIN market_products USING (product_id)
    WHERE product_category_name_english IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id DESC) = 1
), payment AS (
    SELECT * FROM market_payments
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential) = 1
), review AS (
    SELECT * REPLACE (
        coalesce(review_comment_title, 'no comment title') AS review_comment_title,
        coalesce(review_comment_message, 'no comment message') AS review_comment_message
    )
    FROM market_reviews
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC, review_id) = 1
), joined AS (
    SELECT * FROM market_orders JOIN item USING (order_id) JOIN payment USING (order_id) JOIN review USING (order_id)
)
SELECT order_id, customer_unique_id, customer_state, customer_city,
    order_purchase_timestamp AS purchased_at,
    year(purchased_at)::INT AS order_year,
    month(purchased_at)::INT AS order_month,
    (isodow(purchased_at) - 1)::INT AS day_of_week,
    CASE
        WHEN hour(purchased_at) BETWEEN 5 AND 11 THEN 'morning'
        WHEN hour(purchased_at) BETWEEN 12 AND 16 THEN 'afternoon'
        WHEN hour(purchased_at) BETWEEN 17 AND 20 THEN 'evening'
        ELSE 'night'
    END AS day_part,
    product_id, product_category_name_english AS category, product_weight_g,
    order_item_id AS item_count,
    item_count * price AS total_price,
    item_count * freight_value AS total_freight,
    total_price + total_freight AS order_value,
    payment_type, review_score, review_comment_title, review_comment_message
FROM joined
WHERE COLUMNS(*) IS NOT NULL
