-- uses: split_snapshots
SELECT split, churn, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS percent
FROM split_snapshots
WHERE split IN ('train', 'test')
GROUP BY split, churn
