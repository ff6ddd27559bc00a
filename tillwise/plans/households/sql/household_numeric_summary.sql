SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (
    SELECT COLUMNS(* EXCLUDE (household_id, education, marital_status, dt_customer))::DOUBLE FROM households
    UNION ALL BY NAME SELECT NULL AS income  -- A row of nulls keeps the columns of an empty table listed.
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
