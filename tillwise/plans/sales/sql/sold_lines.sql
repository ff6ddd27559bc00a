SELECT
    o_custkey,
    year(o_orderdate)::INT AS order_year,
    p_type AS category,
    l_quantity,
    CASE WHEN isfinite(l_quantity) THEN l_quantity::VARCHAR::DECIMAL(19, 2) END AS quantity,
    CASE WHEN isfinite(p_retailprice) THEN p_retailprice::VARCHAR::DECIMAL(19, 2) END AS unit_price
FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
WHERE p_type IS NOT NULL
