-- uses: split_snapshots
WITH sources AS (
    SELECT fav_traffic_source, row_number() OVER (ORDER BY fav_traffic_source) - 1 AS position
    FROM split_snapshots
    WHERE split = 'train' AND fav_traffic_source IS NOT NULL
    GROUP BY fav_traffic_source
)
SELECT snapshot_month, customer_id, split,
    coalesce(COLUMNS([
        'account_length', 'tot_time_spent', 'tot_add_to_cart', 'tot_promo_page', 'tot_add_promo', 'tot_amount',
        'avg_amount', 'std_amount', 'avg_quantity', 'num_promo_code_used', 'num_0_shipment_fee', 'recency'
    ]), 0)::DOUBLE,
    coalesce(position, 0)::DOUBLE AS fav_traffic_source,
    churn
FROM split_snapshots LEFT JOIN sources USING (fav_traffic_source)
