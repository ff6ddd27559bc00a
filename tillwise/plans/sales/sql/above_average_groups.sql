SELECT p_brand AS brand, avg(p_size) AS average_size
FROM part
WHERE p_brand IS NOT NULL
GROUP BY p_brand
HAVING avg(p_size) > (SELECT avg(p_size) FROM part)
