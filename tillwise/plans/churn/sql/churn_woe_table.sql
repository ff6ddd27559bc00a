-- uses: split_snapshots
WITH counted AS (
    SELECT feature, value, count(*) AS all_rows, count(*) FILTER (churn = 0) AS good, count(*) FILTER (churn = 1) AS bad
    FROM (
        SELECT churn, coalesce(COLUMNS(
            lambda c: NOT regexp_matches(c, '^(avg_|std_|tot_time_spent|snapshot_month|customer_id|split|churn)')
        )::VARCHAR, 'NULL')
        FROM split_snapshots
        WHERE split = 'train'
    ) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (churn))))
    GROUP BY ALL
), shares AS (
    SELECT *, all_rows / sum(all_rows) OVER same AS share, bad / all_rows AS bad_rate,
        good / nullif(sum(good) OVER same, 0) AS good_dist, bad / nullif(sum(bad) OVER same, 0) AS bad_dist
    FROM counted
    WINDOW same AS (PARTITION BY feature)
)
SELECT *,
    if(good > 0 AND bad > 0, ln(good_dist / bad_dist), 0) AS woe,
    coalesce(woe * (good_dist - bad_dist), 0) AS iv
FROM shares
