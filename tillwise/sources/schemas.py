"""DDL schemas for the input tables. Column order matches the CSV exports."""

SCHEMAS = {
    # Store sales
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    # Online shop
    "click_stream": """
        event_id string, session_id string, event_name string, event_time timestamp_ntz,
        traffic_source string, event_metadata string""",
    "shop_transactions": """
        booking_id string, customer_id bigint, session_id string, created_at timestamp_ntz,
        product_metadata string, payment_method string, payment_status string, promo_code string,
        promo_amount bigint, shipment_fee bigint, shipment_date_limit timestamp_ntz, total_amount bigint""",
    "shop_customers": """
        customer_id bigint, gender string, birthdate date, device_type string, home_location string,
        first_join_date date""",
    "shop_catalog_lines": "line_no bigint, raw_line string",
    # Marketplace
    "market_orders": """
        order_id string, customer_id string, customer_unique_id string, customer_zip_code_prefix string,
        customer_city string, customer_state string, order_status string,
        order_purchase_timestamp timestamp_ntz""",
    "market_items": """
        order_id string, order_item_id int, product_id string, seller_id string, price decimal(10,2),
        freight_value decimal(10,2)""",
    "market_payments": """
        order_id string, payment_sequential int, payment_type string, payment_value decimal(10,2)""",
    "market_reviews": """
        review_id string, order_id string, review_score int, review_comment_title string,
        review_comment_message string, review_creation_date timestamp_ntz,
        review_answer_timestamp timestamp_ntz""",
    "market_products": """
        product_id string, product_category_name string, product_category_name_english string,
        product_name_length int, product_description_length int, product_photos_qty int,
        product_weight_g double, product_length_cm int, product_height_cm int, product_width_cm int""",
    # Marketing campaign
    "households": """
        household_id bigint, year_birth int, education string, marital_status string, income double,
        kidhome int, teenhome int, dt_customer string, recency int, mnt_wines int, mnt_fruits int,
        mnt_meat_products int, mnt_fish_products int, mnt_sweet_products int, mnt_gold_prods int,
        num_deals_purchases int, num_web_purchases int, num_catalog_purchases int, num_store_purchases int,
        num_web_visits_month int, accepted_cmp3 int, accepted_cmp4 int, accepted_cmp5 int,
        accepted_cmp1 int, accepted_cmp2 int, complain int, z_cost_contact int, z_revenue int,
        response int""",
    # Flight fares
    "flight_fares": """
        fare_id bigint, airline string, flight string, source_city string, departure_time string,
        stops string, arrival_time string, destination_city string, seat_class string, duration double,
        days_left int, price bigint""",
    # Advertising experiment
    "ad_responses": """
        auction_id string, experiment string, seen_date date, seen_hour int, device_make string,
        platform_os int, browser string, said_yes int, said_no int""",
}

# Tables with free-text values that may contain line breaks. Their files are not splittable: one task reads each.
MULTILINE_TABLES = ("market_reviews",)
