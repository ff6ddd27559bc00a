-- uses: customer_activity_profile
SELECT place_type, place, count(*) AS customers,
    (rank() OVER (PARTITION BY place_type ORDER BY count(*) DESC))::INT AS place_rank
FROM (SELECT address_state AS state, address_city AS city FROM customer_activity_profile)
    UNPIVOT (place FOR place_type IN (state, city))
GROUP BY place_type, place
