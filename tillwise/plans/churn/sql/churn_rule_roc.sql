-- uses: buyer_months
WITH scored AS (
    SELECT churn, floor(epoch(snapshot_month + INTERVAL 1 MONTH - last_booking))::BIGINT AS threshold
    FROM buyer_months
    WHERE churn IS NOT NULL
), area AS (
    -- The Mann-Whitney statistic, from the mean ranks of the churners.
    SELECT (sum(churn * mean_rank) - sum(churn) * (sum(churn) + 1) / 2) / nullif(sum(churn) * sum(1 - churn), 0)
    FROM (
        SELECT churn, (rank() OVER (ORDER BY threshold) + count(*) OVER (ORDER BY threshold)) / 2 AS mean_rank
        FROM scored
    )
)
SELECT DISTINCT threshold,
    sum(churn) OVER (ORDER BY threshold DESC) / nullif(sum(churn) OVER (), 0) AS true_positive_rate,
    sum(1 - churn) OVER (ORDER BY threshold DESC) / nullif(sum(1 - churn) OVER (), 0) AS false_positive_rate,
    (FROM area) AS auc
FROM scored
