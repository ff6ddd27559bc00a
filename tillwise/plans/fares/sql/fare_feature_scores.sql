WITH cells AS (
    SELECT price, attribute, value, dense_rank() OVER (PARTITION BY attribute ORDER BY value) AS position,
        attribute IN ('airline', 'source_city', 'destination_city') AS is_one_hot
    FROM flight_fares UNPIVOT (value FOR attribute IN (
        departure_time, stops, arrival_time, seat_class, airline, source_city, destination_city
    ))
), levels AS (
    SELECT attribute, value AS level FROM cells WHERE is_one_hot
    GROUP BY attribute, value
    QUALIFY value < max(value) OVER (PARTITION BY attribute)
), encoded AS (
    SELECT price, 'duration' AS feature, duration AS x FROM flight_fares
    UNION ALL SELECT price, 'days_left', days_left FROM flight_fares
    UNION ALL SELECT price, attribute, position FROM cells WHERE NOT is_one_hot
    UNION ALL SELECT price, attribute || '_' || level, (value = level)::INT FROM cells JOIN levels USING (attribute)
    -- These features exist even without any fare.
    UNION ALL
    SELECT NULL, unnest(['duration', 'days_left', 'departure_time', 'stops', 'arrival_time', 'seat_class']), NULL
), scored AS (
    SELECT feature, CASE WHEN count(x) > 2 AND min(x) < max(x) AND min(price) < max(price)
        THEN pow(corr(x, price), 2) / (1 - pow(corr(x, price), 2)) * (count(x) - 2)
    END AS f_score
    FROM encoded
    GROUP BY feature
)
SELECT feature, f_score, (row_number() OVER (ORDER BY f_score::FLOAT DESC NULLS LAST, feature))::INT AS score_rank,
    score_rank <= 0.75 * count(*) OVER () AS selected
FROM scored
