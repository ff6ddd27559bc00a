-- uses: household_spreads
WITH layouts AS (
    SELECT feature, if(low = high, low - 0.5, low) AS start, if(low = high, 1, high - low) AS width,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS box,
        if(box = 0, 0, least(width * cbrt(count(*)) / (2 * box), 2 * sqrt(count(*)))) AS by_spread,
        ceil(greatest(log2(count(*)) + 1, by_spread))::INT AS bins
    FROM household_spreads
    GROUP BY feature, low, high
)
SELECT feature, bin_no, start + width * bin_no / bins AS lower_edge, start + width * (bin_no + 1) / bins AS upper_edge,
    count(*) FILTER (
        (value - start) * bins >= width * bin_no
        AND ((value - start) * bins < width * (bin_no + 1) OR bin_no = bins - 1)
    ) AS households
FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM layouts) JOIN household_spreads USING (feature)
GROUP BY ALL
