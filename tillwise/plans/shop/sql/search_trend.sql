-- uses: unique_clicks, top_searches
SELECT event_metadata AS search_text, year(event_time)::INT AS event_year, count(*) AS searches
FROM unique_clicks
WHERE event_name = 'SEARCH' AND event_metadata IN (SELECT search_text FROM top_searches WHERE search_rank <= 3)
GROUP BY ALL
