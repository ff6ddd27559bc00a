-- uses: split_snapshots
WITH shares AS (
    SELECT feature,
        sum(1 - churn) / nullif(sum(sum(1 - churn)) OVER (PARTITION BY feature), 0) AS good,
        sum(churn) / nullif(sum(sum(churn)) OVER (PARTITION BY feature), 0) AS bad
    FROM (
        SELECT churn, round(COLUMNS('^(avg_|std_|tot_time_spent)'), 6)::VARCHAR, COLUMNS(
            lambda c: NOT regexp_matches(c, '^(avg_|std_|tot_time_spent|snapshot_month|customer_id|split|churn)')
        )::VARCHAR
        FROM split_snapshots
        WHERE split = 'train'
        UNION ALL BY NAME SELECT NULL AS churn  -- A row of nulls keeps the features listed without train rows.
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (churn))))
    GROUP BY feature, value
)
SELECT feature, round(sum(if(good > 0 AND bad > 0, (good - bad) * ln(good / bad), 0)), 6) AS information_value
FROM shares
GROUP BY feature
