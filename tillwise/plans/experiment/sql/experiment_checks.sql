SELECT check_name, row_count, 100 * row_count / nullif(all_rows, 0) AS percent
FROM (
    SELECT count(*) AS all_rows,
        count(*) - (SELECT count(*) FROM ad_responses WHERE COLUMNS(*) IS NOT NULL) AS any_null,
        count(*) FILTER (said_yes = 1 AND said_no = 1) AS both_answers,
        count(*) FILTER (said_yes = 0 AND said_no = 0) AS no_response,
        count(*) FILTER (experiment IS NULL OR experiment NOT IN ('control', 'exposed')) AS unknown_arm,
        count(*) - count(DISTINCT auction_id) AS repeated_id
    FROM ad_responses
) UNPIVOT (row_count FOR check_name IN (any_null, both_answers, no_response, unknown_arm, repeated_id))
