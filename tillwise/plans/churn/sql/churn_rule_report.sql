-- uses: buyer_months
WITH judged AS (
    SELECT churn, (day(last_booking) <= 15)::INT AS predicted FROM buyer_months WHERE churn IS NOT NULL
), classes AS (
    SELECT class::VARCHAR AS label,
        (SELECT count(*) FROM judged WHERE churn = class) AS support,
        (SELECT count(*) FROM judged WHERE churn = class AND predicted = 0) AS predicted_0,
        (SELECT count(*) FROM judged WHERE churn = class AND predicted = 1) AS predicted_1,
        coalesce((SELECT avg((churn = predicted)::INT) FROM judged WHERE predicted = class), 0) AS p,
        coalesce((SELECT avg((churn = predicted)::INT) FROM judged WHERE churn = class), 0) AS r
    FROM (VALUES (0), (1)) AS both_classes(class)
), weighed AS (
    SELECT *, 1 AS weight FROM classes
    UNION ALL SELECT * REPLACE ('macro' AS label), 1 FROM classes
    UNION ALL SELECT * REPLACE ('weighted' AS label), support FROM classes
)
SELECT label, sum(support)::BIGINT AS support,
    sum(predicted_0)::BIGINT AS predicted_0, sum(predicted_1)::BIGINT AS predicted_1,
    sum(weight * p) / greatest(sum(weight), 1) AS class_precision,
    sum(weight * r) / greatest(sum(weight), 1) AS class_recall,
    sum(weight * if(p + r = 0, 0, 2 * p * r / (p + r))) / greatest(sum(weight), 1) AS class_f1,
    (SELECT coalesce(avg((churn = predicted)::INT), 0) FROM judged) AS accuracy
FROM weighed
GROUP BY label
