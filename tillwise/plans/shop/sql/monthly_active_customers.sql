SELECT date_trunc('month', created_at)::DATE AS order_month,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) FILTER (promo_code IS NOT NULL) AS promo_customers
FROM shop_transactions
WHERE payment_status = 'Success' AND customer_id IS NOT NULL AND year(created_at) >= 2021
GROUP BY ALL
