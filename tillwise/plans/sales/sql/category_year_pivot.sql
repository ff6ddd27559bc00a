-- uses: sold_lines
SELECT
    count(*) FILTER (order_year = 1995) AS y1995,
    count(*) FILTER (order_year = 1996) AS y1996,
    count(*) FILTER (order_year = 1997) AS y1997,
    count(*) FILTER (order_year = 1998) AS y1998,
    count(*) FILTER (order_year = 1999) AS y1999,
    count(*) FILTER (order_year = 2000) AS y2000,
    count(*) FILTER (order_year = 2001) AS y2001
FROM sold_lines
WHERE lower(category) = 'promo'
