-- uses: unique_clicks
SELECT (row_number() OVER (ORDER BY count(*) DESC, event_metadata))::INT AS search_rank,
    event_metadata AS search_text, count(*) AS searches
FROM unique_clicks
WHERE event_name = 'SEARCH' AND event_metadata IS NOT NULL
GROUP BY event_metadata
QUALIFY search_rank <= 10
