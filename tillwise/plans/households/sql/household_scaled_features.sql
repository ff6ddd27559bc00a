-- uses: household_features
WITH encoded AS (
    SELECT household_id, feature, x
    FROM (
        SELECT household_id, COLUMNS(* EXCLUDE (household_id, education, marital_status, most_spent_on))::DOUBLE,
            (dense_rank() OVER (ORDER BY education))::DOUBLE AS education,
            (dense_rank() OVER (ORDER BY marital_status))::DOUBLE AS marital_status
        FROM household_features
    ) UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (household_id))))
    UNION ALL
    SELECT household_id, 'most_spent_on_' || level, (level = most_spent_on)::DOUBLE
    FROM (SELECT *, unnest((SELECT list(DISTINCT most_spent_on) FROM household_features)) AS level
          FROM household_features)
)
SELECT household_id, feature,
    coalesce((x - min(x) OVER same) / nullif(max(x) OVER same - min(x) OVER same, 0), 0) AS value
FROM encoded
WINDOW same AS (PARTITION BY feature)
