-- uses: unique_bookings
SELECT dimension, value, count(*) AS bookings,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS percent
FROM (
    SELECT payment_status, CASE WHEN payment_status = 'Success' THEN payment_method END AS payment_method
    FROM unique_bookings
) UNPIVOT (value FOR dimension IN (COLUMNS(*)))
GROUP BY dimension, value
