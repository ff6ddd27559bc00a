-- uses: shopper_attributes
SELECT dimension, value, count(*) AS customers,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS percent
FROM (
    SELECT a.age::VARCHAR AS age, a.age_range, a.gender, a.home_location, a.device_type,
        CASE WHEN month(first_join_date) <= 7 THEN first_join_year::VARCHAR END AS first_join_year
    FROM shopper_attributes AS a JOIN shop_customers USING (customer_id)
) UNPIVOT (value FOR dimension IN (COLUMNS(*)))
GROUP BY dimension, value
