WITH arms AS (
    SELECT experiment, count(*) AS responders, sum(said_yes)::BIGINT AS successes, sum(said_no)::BIGINT AS failures
    FROM (SELECT DISTINCT * FROM ad_responses)
    WHERE experiment IN ('control', 'exposed') AND (said_yes = 1 AND said_no = 0 OR said_yes = 0 AND said_no = 1)
    GROUP BY experiment
)
SELECT *, successes / responders AS success_rate,
    responders * sum(successes) OVER () / sum(responders) OVER () AS expected_successes,
    responders * sum(failures) OVER () / sum(responders) OVER () AS expected_failures
FROM arms
