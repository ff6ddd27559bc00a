WITH aged AS (
    SELECT *, ((SELECT year(max(created_at)) FROM shop_transactions) - year(birthdate))::INT AS age
    FROM shop_customers
)
SELECT customer_id, gender, device_type, home_location,
    CASE
        WHEN home_location IN ('Norvath', 'Eskmere', 'Tarnholt') THEN 'North'
        WHEN home_location IN ('Selmara', 'Portavel', 'Quillbay') THEN 'Coast'
        WHEN home_location IN ('Orrendal', 'Kestrim') THEN 'Highlands'
        WHEN home_location IN ('Ylvessa', 'Little Ylvessa') THEN 'Isles'
        ELSE 'Other'
    END AS home_region,
    age,
    CASE WHEN age < 15 THEN '< 15' WHEN age <= 35 THEN '15 - 35' WHEN age > 35 THEN '> 35' END AS age_range,
    floor((DATE '2022-07-31' - first_join_date) / 30.436875)::INT AS account_length,
    year(first_join_date)::INT AS first_join_year
FROM aged
