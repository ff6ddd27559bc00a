SELECT seen_date, experiment, count(*) AS impressions,
    count(*) FILTER (said_yes = 1 AND said_no = 0 OR said_yes = 0 AND said_no = 1) AS responders,
    count(*) FILTER (said_yes = 1 AND said_no = 0) AS successes,
    successes / nullif(responders, 0) AS success_rate
FROM (SELECT DISTINCT * FROM ad_responses)
WHERE experiment IN ('control', 'exposed')
GROUP BY seen_date, experiment
