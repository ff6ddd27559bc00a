-- uses: rfm_scores, rfm_segments
SELECT segment, count(*) AS customers,
    round_even(100000 * count(*) / sum(count(*)) OVER (), 0) / 1000 AS percent,
    avg(recency) AS recency_mean, median(recency) AS recency_median,
    min(recency) AS recency_min, max(recency) AS recency_max,
    avg(frequency) AS frequency_mean, median(frequency) AS frequency_median,
    min(frequency) AS frequency_min, max(frequency) AS frequency_max,
    avg(monetary) AS monetary_mean, median(monetary) AS monetary_median,
    min(monetary) AS monetary_min, max(monetary) AS monetary_max
FROM rfm_scores JOIN rfm_segments USING (customer_id)
GROUP BY segment
