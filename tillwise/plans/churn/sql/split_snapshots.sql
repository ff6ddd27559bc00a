-- uses: churn_snapshots
SELECT *, CASE
    WHEN snapshot_month BETWEEN '2021-07-01' AND '2021-09-01' THEN 'backtest'
    WHEN snapshot_month IN ('2021-10-01', '2022-01-01') THEN 'test'
    WHEN snapshot_month BETWEEN '2021-11-01' AND '2022-06-01' THEN 'train'
    WHEN snapshot_month = '2022-07-01' THEN 'predict'
END AS split
FROM churn_snapshots
WHERE split = 'predict'
    OR split IN ('train', 'backtest') AND churn IS NOT NULL
    OR split = 'test' AND churn IS NOT NULL AND fav_traffic_source IS NOT NULL
