WITH cleaned AS (
    SELECT * REPLACE (
        CASE
            WHEN education IN ('Graduation', '2n Cycle') THEN 'Graduate'
            WHEN education IN ('Master', 'PhD') THEN 'Postgraduate'
            WHEN education = 'Basic' THEN 'Undergraduate'
            ELSE education
        END AS education,
        CASE
            WHEN marital_status IN ('Together', 'Married') THEN 'Relationship'
            WHEN marital_status IN ('Divorced', 'Widow', 'Alone', 'Absurd', 'YOLO') THEN 'Single'
            ELSE marital_status
        END AS marital_status,
        coalesce(income, (SELECT median(income) FROM households)) AS income
    )
    FROM households
    WHERE strftime(try_strptime(dt_customer, '%d-%m-%Y'), '%d-%m-%Y') = dt_customer
)
SELECT household_id, education, marital_status, income, recency, num_deals_purchases, num_web_visits_month,
    complain, response,
    kidhome + teenhome AS kids,
    kids + if(marital_status = 'Single', 1, 2) AS tot_member,
    mnt_wines::BIGINT + mnt_fruits + mnt_meat_products + mnt_fish_products + mnt_sweet_products + mnt_gold_prods
        AS mnt_all_prods,
    accepted_cmp1 + accepted_cmp2 + accepted_cmp3 + accepted_cmp4 + accepted_cmp5 AS num_accepted_cmp,
    num_web_purchases + num_catalog_purchases + num_store_purchases AS num_all_purchases,
    2023 - year_birth AS age,
    2023 - right(dt_customer, 4)::INT AS enrollment_age,
    CASE greatest(mnt_wines, mnt_fruits, mnt_meat_products, mnt_fish_products, mnt_sweet_products, mnt_gold_prods)
        WHEN mnt_wines THEN 'wines'
        WHEN mnt_fruits THEN 'fruits'
        WHEN mnt_meat_products THEN 'meat_products'
        WHEN mnt_fish_products THEN 'fish_products'
        WHEN mnt_sweet_products THEN 'sweet_products'
        ELSE 'gold_prods'
    END AS most_spent_on
FROM cleaned
