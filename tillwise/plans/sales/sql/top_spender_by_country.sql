-- uses: priced_orders
SELECT n_name AS country, c_custkey AS customer_id, c_name AS customer_name, sum(total)::DOUBLE AS total_spent
FROM priced_orders JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey
GROUP BY n_name, c_custkey, c_name
QUALIFY rank() OVER (PARTITION BY n_name ORDER BY sum(total) DESC) = 1
