-- uses: customer_bookings, booking_items_explode, catalog_load
WITH paid AS (
    SELECT *, max(created_at) OVER (PARTITION BY snapshot_month) AS latest
    FROM customer_bookings
    JOIN (SELECT booking_id, sum(quantity) AS quantity FROM booking_items_explode GROUP BY ALL) USING (booking_id)
    WHERE payment_status = 'Success'
), spending AS (
    SELECT snapshot_month, customer_id, count(*) AS tot_order,
        sum(total_amount)::BIGINT AS tot_amount,
        avg(total_amount) AS avg_amount,
        stddev_samp(total_amount) AS std_amount,
        coalesce(sum(quantity), 0)::BIGINT AS tot_quantity,
        avg(quantity) AS avg_quantity,
        stddev_samp(quantity) AS std_quantity,
        sum(promo_amount)::BIGINT AS tot_promo_amount,
        avg(promo_amount) AS avg_promo_amount,
        stddev_samp(promo_amount) AS std_promo_amount,
        sum(shipment_fee)::BIGINT AS tot_shipment_fee,
        avg(shipment_fee) AS avg_shipment_fee,
        stddev_samp(shipment_fee) AS std_shipment_fee,
        avg(floor(epoch(shipment_date_limit - created_at) / 86400)) AS avg_shipment_time,
        count(promo_code) AS num_promo_code_used,
        count(*) FILTER (shipment_fee = 0) AS num_0_shipment_fee,
        min(floor(epoch(latest - created_at) / 86400))::INT AS recency
    FROM paid
    GROUP BY ALL
), methods AS (
    SELECT snapshot_month, customer_id, payment_method AS fav_payment_method
    FROM customer_bookings
    WHERE payment_method IS NOT NULL
    GROUP BY snapshot_month, customer_id, payment_method
    QUALIFY row_number() OVER (PARTITION BY snapshot_month, customer_id ORDER BY count(*) DESC, payment_method) = 1
), variety AS (
    SELECT snapshot_month, paid.customer_id,
        count(DISTINCT (base_colour, product_year, product_name)) FILTER (product_name IS NOT NULL)
            AS num_order_distinct_product
    FROM paid JOIN booking_items_explode USING (booking_id) LEFT JOIN catalog_load USING (product_id)
    GROUP BY ALL
)
SELECT *
FROM spending LEFT JOIN methods USING (snapshot_month, customer_id) JOIN variety USING (snapshot_month, customer_id)
