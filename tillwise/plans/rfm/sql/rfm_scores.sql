-- uses: unique_bookings
WITH measures AS (
    SELECT customer_id,
        floor(epoch((SELECT max(created_at) FROM shop_transactions) - max(created_at)) / 86400)::INT AS recency,
        count(*) AS frequency,
        sum(total_amount)::BIGINT AS monetary
    FROM unique_bookings
    WHERE payment_status = 'Success' AND customer_id IS NOT NULL
    GROUP BY customer_id
), ranked AS (
    -- An edge lies below a value if its position is below the number of smaller values.
    SELECT *, count(*) OVER () AS n,
        rank() OVER (ORDER BY recency) - 1 AS r_smaller,
        rank() OVER (ORDER BY frequency) - 1 AS f_smaller,
        rank() OVER (ORDER BY monetary) - 1 AS m_smaller
    FROM measures
)
SELECT customer_id, recency, frequency, monetary,
    (5 - len([k FOR k IN [1, 2, 3, 4] IF k * (n - 1) // 5 < r_smaller]))::INT AS r_score,
    (1 + len([k FOR k IN [1, 2, 3, 4] IF k * (n - 1) // 5 < f_smaller]))::INT AS f_score,
    (1 + len([k FOR k IN [1, 2, 3, 4] IF k * (n - 1) // 5 < m_smaller]))::INT AS m_score,
    concat(r_score, f_score, m_score) AS rfm_code
FROM ranked
