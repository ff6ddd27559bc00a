-- uses: churn_labels, churn_session_features, churn_order_features, shopper_attributes
WITH described AS (
    SELECT snapshot_month, customer_id, a.home_region, a.gender, a.device_type,
        floor((last_day(snapshot_month) - birthdate) / 365.2425)::INT AS age,
        floor((last_day(snapshot_month) - first_join_date) / 30.436875)::INT AS account_length
    FROM churn_labels JOIN shop_customers USING (customer_id) JOIN shopper_attributes AS a USING (customer_id)
    WHERE first_join_date <= last_day(snapshot_month)
)
SELECT * EXCLUDE (churn), churn
FROM churn_labels
LEFT JOIN described USING (snapshot_month, customer_id)
JOIN churn_session_features USING (snapshot_month, customer_id)
JOIN churn_order_features USING (snapshot_month, customer_id)
