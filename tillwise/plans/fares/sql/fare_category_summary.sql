WITH counted AS (
    SELECT column_name, value, count(value) AS fares
    FROM (
        SELECT * EXCLUDE (fare_id, duration, days_left, price) FROM flight_fares
        UNION ALL BY NAME SELECT NULL AS airline  -- A row of nulls keeps the columns of an empty table listed.
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, sum(fares)::BIGINT AS value_count, count(value) AS distinct_count,
    first(value ORDER BY fares DESC, value) AS top_value, max(fares) AS top_count,
    (SELECT count(*) FROM flight_fares)
        - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (fare_id) FROM flight_fares)) AS repeated_offers
FROM counted
GROUP BY column_name
