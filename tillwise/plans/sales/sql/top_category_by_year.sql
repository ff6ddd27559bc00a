-- uses: sold_lines
SELECT order_year, category, sum(quantity)::DOUBLE AS total_quantity
FROM sold_lines
WHERE order_year IS NOT NULL AND quantity IS NOT NULL
GROUP BY order_year, category
QUALIFY rank() OVER (PARTITION BY order_year ORDER BY sum(quantity) DESC) = 1
