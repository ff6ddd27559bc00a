-- uses: customer_activity_profile, customer_basket_profile, customer_preferences, customer_review_profile
SELECT * EXCLUDE (leaning)
FROM customer_activity_profile
JOIN customer_basket_profile USING (customer_unique_id)
JOIN customer_preferences USING (customer_unique_id)
JOIN customer_review_profile USING (customer_unique_id)
