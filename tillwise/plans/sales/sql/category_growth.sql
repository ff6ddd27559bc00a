-- uses: sold_lines
WITH years AS (
    SELECT order_year, sum(quantity) AS units, lag(sum(quantity)) OVER (ORDER BY order_year) AS previous
    FROM sold_lines
    WHERE lower(category) = 'promo' AND order_year IS NOT NULL AND quantity IS NOT NULL
    GROUP BY order_year
)
SELECT order_year, units::DOUBLE AS quantity, previous::DOUBLE AS previous_quantity,
    round(10000 * (units - previous) / nullif(previous, 0)) / 100 AS percent_change,
    order_year - 1 IN (SELECT order_year FROM years) AS adjacent
FROM years
