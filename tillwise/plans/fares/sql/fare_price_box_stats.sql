WITH boxed AS (
    SELECT dimension, value, price::DOUBLE AS x,
        quantile_cont(price, [0.25, 0.5, 0.75]) OVER (PARTITION BY dimension, value) AS q,
        x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM (SELECT *, 'all' AS "all", airline || '/' || seat_class AS airline_class FROM flight_fares)
        UNPIVOT (value FOR dimension IN (
            "all", airline_class, airline, seat_class, departure_time, arrival_time, source_city, destination_city
        ))
)
SELECT dimension, value, count(*) AS fares, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(x) FILTER (inside) AS lower_whisker, max(x) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outliers
FROM boxed
GROUP BY ALL
