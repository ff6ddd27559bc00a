-- uses: churn_training_set
WITH cells AS (
    SELECT snapshot_month, split, feature, round(value, 6) AS x
    FROM (
        UNPIVOT churn_training_set ON COLUMNS(* EXCLUDE (snapshot_month, customer_id, split, churn))
        INTO NAME feature VALUE value
    )
), trained AS (
    SELECT feature, avg(x) AS train_mean, count(*) AS n, list(x ORDER BY x) AS ordered
    FROM cells
    WHERE split = 'train'
    GROUP BY feature
), deciles AS (
    SELECT feature, train_mean, n, [ordered[k * (n - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges
    FROM trained
), binned AS (
    SELECT snapshot_month, split, feature, len([edge FOR edge IN edges IF edge < x]) AS bin
    FROM cells JOIN deciles USING (feature)
), months AS (
    SELECT snapshot_month, feature, split, count(*) AS customers, avg(x) AS month_mean, unnest(range(10)) AS bin
    FROM cells
    GROUP BY snapshot_month, feature, split
), shares AS (
    SELECT *, greatest(in_month / customers, 0.0001) AS a, greatest(in_train / n, 0.0001) AS e
    FROM months
    LEFT JOIN deciles USING (feature)
    LEFT JOIN (
        SELECT snapshot_month, feature, bin, count(*) AS in_month FROM binned GROUP BY ALL
    ) USING (snapshot_month, feature, bin)
    LEFT JOIN (
        SELECT feature, bin, count(*) AS in_train FROM binned WHERE split = 'train' GROUP BY ALL
    ) USING (feature, bin)
)
SELECT snapshot_month, feature, split, customers, month_mean, train_mean,
    sum((a - e) * ln(a / e)) FILTER (n > 0) AS stability_index
FROM shares
GROUP BY ALL
