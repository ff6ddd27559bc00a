-- uses: unique_clicks, booking_items_explode, shopper_attributes, catalog_load
WITH paired AS (
    SELECT product_name, article_type, CASE
        WHEN gender = 'M' AND age >= 15 THEN 'men'
        WHEN gender = 'F' AND age >= 15 THEN 'women'
        WHEN gender = 'M' AND age < 15 THEN 'boys'
        WHEN gender = 'F' AND age < 15 THEN 'girls'
    END AS audience
    FROM unique_clicks
    JOIN booking_items_explode USING (session_id)
    JOIN shopper_attributes USING (customer_id)
    JOIN catalog_load USING (product_id)
    WHERE contains(event_metadata, 'Thrift')
)
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, value))::INT AS value_rank,
    value, count(*) AS pairs
FROM (SELECT 'all' AS segment, product_name AS value FROM paired UNION ALL SELECT audience, article_type FROM paired)
WHERE segment IS NOT NULL AND value IS NOT NULL
GROUP BY segment, value
QUALIFY value_rank <= 20
