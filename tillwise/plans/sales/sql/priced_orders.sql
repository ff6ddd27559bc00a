SELECT o_custkey, o_orderdate, o_totalprice::VARCHAR::DECIMAL(19, 2) AS total
FROM orders
WHERE isfinite(o_totalprice)
