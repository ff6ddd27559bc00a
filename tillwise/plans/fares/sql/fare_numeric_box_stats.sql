WITH boxed AS (
    SELECT column_name, x, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY column_name) AS q,
        x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM (SELECT COLUMNS(['duration', 'days_left', 'price'])::DOUBLE FROM flight_fares)
        UNPIVOT (x FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS fares, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(x) FILTER (inside) AS lower_whisker, max(x) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outliers
FROM boxed
GROUP BY ALL
