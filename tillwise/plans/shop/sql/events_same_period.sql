-- uses: unique_clicks
SELECT year(event_time)::INT AS event_year, event_name, count(*) AS events
FROM unique_clicks
WHERE month(event_time) <= 7
GROUP BY ALL
