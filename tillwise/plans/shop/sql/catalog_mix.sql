-- uses: catalog_load
SELECT dimension, value, count(*) AS products,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS percent
FROM (SELECT COLUMNS(* EXCLUDE (product_id, product_name))::VARCHAR FROM catalog_load)
    UNPIVOT (value FOR dimension IN (COLUMNS(*)))
GROUP BY dimension, value
