SELECT month(created_at)::INT AS month_of_year, count(DISTINCT (customer_id, year(created_at))) AS customer_months
FROM shop_transactions
WHERE promo_code IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL
