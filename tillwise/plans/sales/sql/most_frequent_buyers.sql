SELECT c_custkey AS customer_id, c_name AS customer_name, count(*) AS order_count
FROM customer JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey, c_name
QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
