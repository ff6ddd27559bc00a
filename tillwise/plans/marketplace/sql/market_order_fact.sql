-- uses: complete_orders
SELECT * REPLACE (
    total_price::DOUBLE AS total_price, total_freight::DOUBLE AS total_freight, order_value::DOUBLE AS order_value
)
FROM complete_orders
