-- uses: household_spreads
WITH curves AS (
    SELECT feature, point_no, x, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS height
    FROM (
        SELECT *, low + (high - low) * point_no / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point_no FROM household_spreads WHERE low < high)
    )
    GROUP BY ALL
)
SELECT feature, point_no, x, if(height < 1e-12, 0, height) AS density FROM curves
