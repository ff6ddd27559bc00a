-- uses: churn_training_set
WITH cells AS (
    SELECT * FROM churn_training_set
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (snapshot_month, customer_id, split, churn))))
), widest AS (
    SELECT max(variance) FROM (SELECT var_pop(x) AS variance FROM cells WHERE split = 'train' GROUP BY feature)
), classes AS (
    SELECT feature, churn AS class, count(*) AS members, avg(x) AS mean,
        var_pop(x) + 1e-9 * nullif((FROM widest), 0) AS variance
    FROM cells
    WHERE split = 'train'
    GROUP BY feature, churn
), joint AS (
    SELECT snapshot_month, customer_id, churn, class,
        ln(max(members)) - sum(ln(2 * pi() * variance) + pow(x - mean, 2) / variance) / 2 AS log_joint
    FROM cells LEFT JOIN classes USING (feature)
    WHERE split = 'test'
    GROUP BY ALL
)
SELECT snapshot_month, customer_id, churn,
    max(log_joint) FILTER (class = 1) - max(log_joint) FILTER (class = 0) AS log_odds,
    (log_odds > 0)::INT AS predicted
FROM joint
GROUP BY snapshot_month, customer_id, churn
