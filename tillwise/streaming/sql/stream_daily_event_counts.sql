-- uses: unique_clicks
SELECT event_time::DATE AS event_date, event_name, count(*) AS events,
    count(*) FILTER (traffic_source = 'MOBILE') AS mobile_events,
    count(*) FILTER (traffic_source = 'WEB') AS web_events
FROM unique_clicks
GROUP BY ALL
