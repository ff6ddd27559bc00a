SELECT airline, seat_class, count(*) AS fares,
    100 * sum(count(*)) OVER (PARTITION BY seat_class) / sum(count(*)) OVER () AS class_percent
FROM flight_fares
GROUP BY airline, seat_class
