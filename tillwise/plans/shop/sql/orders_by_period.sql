-- uses: unique_bookings
SELECT grain, period, count(*) AS bookings
FROM (
    SELECT CASE WHEN month(created_at) <= 7 THEN year(created_at)::VARCHAR END AS year,
        month(created_at)::VARCHAR AS month, dayname(created_at) AS weekday, hour(created_at)::VARCHAR AS hour
    FROM unique_bookings
    WHERE payment_status = 'Success'
) UNPIVOT (period FOR grain IN (COLUMNS(*)))
GROUP BY grain, period
