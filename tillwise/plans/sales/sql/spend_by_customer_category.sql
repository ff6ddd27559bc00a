-- uses: sold_lines
SELECT c_custkey AS customer_id, category, c_name AS customer_name,
    sum(unit_price * quantity)::DOUBLE AS total_spent
FROM sold_lines JOIN customer ON c_custkey = o_custkey
GROUP BY ALL
