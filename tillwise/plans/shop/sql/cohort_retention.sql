WITH dated AS (
    SELECT customer_id, created_at,
        date_trunc('month', min(created_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM shop_transactions
    WHERE payment_status = 'Success' AND customer_id IS NOT NULL
), counted AS (
    SELECT cohort_month, (date_diff('month', cohort_month, created_at) + 1)::INT AS month_index,
        count(DISTINCT customer_id) AS customers
    FROM dated
    WHERE year(cohort_month) >= 2020
    GROUP BY ALL
)
SELECT *, customers / first_value(customers) OVER (PARTITION BY cohort_month ORDER BY month_index) AS retention
FROM counted
