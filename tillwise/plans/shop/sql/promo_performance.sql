-- uses: unique_bookings
SELECT promo_code, count(*) AS bookings, avg(promo_amount) AS average_promo_amount
FROM unique_bookings
WHERE promo_code IS NOT NULL
GROUP BY promo_code
