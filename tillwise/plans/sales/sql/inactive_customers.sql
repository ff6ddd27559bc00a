SELECT c_custkey AS customer_id FROM customer
EXCEPT
SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1995
