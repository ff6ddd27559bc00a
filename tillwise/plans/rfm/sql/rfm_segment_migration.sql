-- uses: unique_bookings, rfm_code_segments
WITH months AS (
    SELECT date_trunc('month', created_at)::DATE AS snapshot_month, max(created_at) AS latest
    FROM shop_transactions
    GROUP BY snapshot_month
), measures AS (
    SELECT snapshot_month, customer_id, floor(epoch(latest - max(created_at)) / 86400) AS recency,
        count(*) AS frequency, sum(total_amount) AS monetary
    FROM unique_bookings JOIN months ON created_at <= latest
    WHERE payment_status = 'Success' AND customer_id IS NOT NULL
    GROUP BY snapshot_month, latest, customer_id
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_month) AS n,
        rank() OVER (PARTITION BY snapshot_month ORDER BY recency) - 1 AS r_smaller,
        rank() OVER (PARTITION BY snapshot_month ORDER BY frequency) - 1 AS f_smaller,
        rank() OVER (PARTITION BY snapshot_month ORDER BY monetary) - 1 AS m_smaller
    FROM measures
), coded AS (
    SELECT *, concat(
        5 - len([k FOR k IN [1, 2, 3, 4] IF k * (n - 1) // 5 < r_smaller]),
        1 + len([k FOR k IN [1, 2, 3, 4] IF k * (n - 1) // 5 < f_smaller]),
        1 + len([k FOR k IN [1, 2, 3, 4] IF k * (n - 1) // 5 < m_smaller])
    ) AS rfm_code
    FROM ranked
), moves AS (
    SELECT snapshot_month, monetary, segment AS to_segment,
        lag(segment, 1, 'None') OVER (PARTITION BY customer_id ORDER BY snapshot_month) AS from_segment
    FROM coded JOIN rfm_code_segments USING (rfm_code)
)
SELECT snapshot_month, from_segment, to_segment, count(*) AS customers, sum(monetary)::BIGINT AS total_monetary,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY snapshot_month, from_segment) AS percent
FROM moves
GROUP BY snapshot_month, from_segment, to_segment
