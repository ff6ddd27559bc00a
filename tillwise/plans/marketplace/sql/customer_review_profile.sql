-- uses: complete_orders
SELECT customer_unique_id,
    avg(review_score) AS average_score,
    if(average_score BETWEEN 4 AND 5, 'satisfied', 'dissatisfied') AS satisfaction_level,
    nullif(count(*) FILTER (
        review_comment_title <> 'no comment title' AND review_comment_message <> 'no comment message'
    ), 0) AS commented_orders,
    commented_orders / count(*) AS commented_ratio,
    (sum(review_score) FILTER (order_year = 2018) - sum(review_score) FILTER (order_year = 2017))
        / nullif(sum(review_score) FILTER (order_year = 2017), 0) AS score_growth,
    CASE sign(score_growth)
        WHEN 1 THEN 'increase' WHEN 0 THEN 'no changes' WHEN -1 THEN 'decrease' ELSE 'no data'
    END AS growth_status,
    nullif(count(*) FILTER (review_score IN (4, 5)), 0) / count(*) AS positive_ratio,
    nullif(count(*) FILTER (review_score IN (1, 2, 3)), 0) / count(*) AS negative_ratio,
    CASE sign(positive_ratio - negative_ratio)
        WHEN 1 THEN 'positive' WHEN 0 THEN 'even' WHEN -1 THEN 'negative'
    END AS leaning
FROM complete_orders
GROUP BY customer_unique_id
