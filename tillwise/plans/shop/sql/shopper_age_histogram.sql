-- uses: shopper_attributes
WITH ranges AS (
    SELECT gender, if(min(age) = max(age), 0.5, 0) AS margin, min(age) - margin AS low, max(age) + margin AS high
    FROM shopper_attributes
    WHERE gender IN ('F', 'M') AND age IS NOT NULL
    GROUP BY gender
), bins AS (
    SELECT gender, bin_no, low + (high - low) * bin_no * 0.05 AS low_end, low_end + (high - low) * 0.05 AS high_end
    FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM ranges)
)
SELECT gender, bin_no, low_end::DOUBLE AS lower_edge, high_end::DOUBLE AS upper_edge,
    count(*) FILTER (age >= low_end AND (age < high_end OR bin_no = 19)) AS customers
FROM bins JOIN shopper_attributes USING (gender)
GROUP BY ALL
