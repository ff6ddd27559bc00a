-- uses: customer_bookings, unique_clicks
WITH dated_clicks AS (
    SELECT date_trunc('month', event_time)::DATE AS snapshot_month, * FROM unique_clicks
), visits AS (
    SELECT snapshot_month, customer_id, session_id, epoch(max(event_time) - min(event_time)) AS seconds,
        first(traffic_source ORDER BY event_time, event_id) AS source
    FROM customer_bookings LEFT JOIN dated_clicks USING (session_id, snapshot_month)
    GROUP BY ALL
), browsing AS (
    SELECT snapshot_month, customer_id, count(*) AS tot_session, coalesce(sum(seconds), 0) AS tot_time_spent,
        first(source ORDER BY votes DESC, source) AS fav_traffic_source
    FROM (SELECT *, count(source) OVER (PARTITION BY snapshot_month, customer_id, source) AS votes FROM visits)
    GROUP BY ALL
), counted AS (
    SELECT snapshot_month, customer_id,
        count(*) FILTER (event_name = 'CLICK') AS tot_click,
        count(*) FILTER (event_name = 'HOMEPAGE') AS tot_homepage,
        count(*) FILTER (event_name = 'ADD_TO_CART') AS tot_add_to_cart,
        count(*) FILTER (event_name = 'SCROLL') AS tot_scroll,
        count(*) FILTER (event_name = 'ITEM_DETAIL') AS tot_item_detail,
        count(*) FILTER (event_name = 'SEARCH') AS tot_search,
        count(*) FILTER (event_name = 'BOOKING') AS tot_booking,
        count(*) FILTER (event_name = 'PROMO_PAGE') AS tot_promo_page,
        count(*) FILTER (event_name = 'ADD_PROMO') AS tot_add_promo
    FROM customer_bookings LEFT JOIN dated_clicks USING (session_id, snapshot_month)
    GROUP BY ALL
)
SELECT * FROM browsing JOIN counted USING (snapshot_month, customer_id)
