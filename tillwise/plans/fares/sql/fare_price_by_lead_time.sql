SELECT days_left, count(*) AS fares, avg(price) AS mean_price
FROM flight_fares
GROUP BY days_left
