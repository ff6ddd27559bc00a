-- uses: customer_bookings
WITH months AS (
    SELECT snapshot_month, customer_id, max(created_at) AS last_booking
    FROM customer_bookings
    WHERE payment_status = 'Success'
    GROUP BY ALL
)
SELECT this.*,
    CASE WHEN last_day(this.snapshot_month + INTERVAL 1 MONTH) <= (SELECT max(created_at)::DATE FROM shop_transactions)
        THEN (following.customer_id IS NULL)::INT
    END AS churn
FROM months AS this
LEFT JOIN months AS following
    ON following.customer_id = this.customer_id AND following.snapshot_month = this.snapshot_month + INTERVAL 1 MONTH
