SELECT c_custkey AS customer_id, c_name AS customer_name, count(DISTINCT year(o_orderdate)) AS year_count
FROM customer JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey, c_name
HAVING year_count > 1
