-- uses: unique_clicks
SELECT event_name, count(*) AS events, 100 * count(*) / sum(count(*)) OVER () AS event_percent
FROM unique_clicks
GROUP BY event_name
