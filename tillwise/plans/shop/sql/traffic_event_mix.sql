-- uses: unique_clicks
SELECT traffic_source, event_name, count(*) AS events,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY traffic_source) AS percent_of_source,
    100 * sum(count(*)) OVER (PARTITION BY traffic_source) / sum(count(*)) OVER () AS source_percent
FROM unique_clicks
WHERE traffic_source IS NOT NULL
GROUP BY traffic_source, event_name
