-- uses: booking_items_explode, catalog_load
WITH placed AS (
    SELECT product_id, sum(coalesce(quantity, 0))::BIGINT AS units,
        (row_number() OVER (ORDER BY units DESC, product_id))::INT AS most,
        (row_number() OVER (ORDER BY units, product_id))::INT AS least
    FROM booking_items_explode
    WHERE payment_status = 'Success' AND product_id IS NOT NULL
    GROUP BY product_id
)
SELECT ranking, place, product_id, product_name, units
FROM (SELECT * FROM placed UNPIVOT (place FOR ranking IN (most, "least")))
LEFT JOIN catalog_load USING (product_id)
WHERE place <= 5
