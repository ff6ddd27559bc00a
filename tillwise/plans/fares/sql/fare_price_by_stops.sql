SELECT seat_class, airline, stops, count(*) AS fares, avg(price) AS mean_price,
    mean_price - 1.96 * stddev_samp(price) / sqrt(fares) AS mean_low,
    mean_price + 1.96 * stddev_samp(price) / sqrt(fares) AS mean_high
FROM flight_fares
GROUP BY seat_class, airline, stops
