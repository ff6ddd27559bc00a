-- uses: unique_bookings
WITH parsed AS (
    SELECT *, try_cast(replace(replace(product_metadata, '''', '"'), 'None', 'null') AS JSON) AS document
    FROM unique_bookings
), listed AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS records
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN product_metadata IS NULL THEN 'missing'
        WHEN len(records) = 0 THEN 'empty'
        WHEN list_bool_and([
            list_sort(json_keys(record)) = ['item_price', 'product_id', 'quantity'] AND list_bool_and([
                coalesce(field::VARCHAR, 'null') = coalesce(try_cast(field::VARCHAR AS BIGINT)::VARCHAR, 'null')
                FOR field IN json_extract(record, '$.*')
            ])
            FOR record IN records
        ]) THEN 'ok'
        ELSE 'malformed'
    END AS parse_status
    FROM listed
), items AS (
    SELECT *, unnest(if(parse_status = 'ok', generate_series(1, len(records)), [0])) AS item_no FROM judged
)
SELECT booking_id, item_no::INT AS item_no, customer_id, session_id, created_at, payment_method, payment_status,
    promo_code, promo_amount, shipment_fee, shipment_date_limit, total_amount,
    (records[item_no] ->> 'product_id')::BIGINT AS product_id,
    (records[item_no] ->> 'quantity')::BIGINT AS quantity,
    (records[item_no] ->> 'item_price')::BIGINT AS item_price,
    parse_status
FROM items
