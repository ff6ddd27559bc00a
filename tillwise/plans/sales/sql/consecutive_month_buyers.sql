SELECT count(DISTINCT c_custkey) AS customer_count
FROM customer
JOIN orders AS earlier ON earlier.o_custkey = c_custkey
JOIN orders AS later ON later.o_custkey = c_custkey
    AND year(later.o_orderdate) = year(earlier.o_orderdate)
    AND month(later.o_orderdate) = month(earlier.o_orderdate) + 1
