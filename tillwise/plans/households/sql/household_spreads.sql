-- uses: household_features
SELECT feature, value, min(value) OVER same AS low, max(value) OVER same AS high,
    stddev_samp(value) OVER same * pow(count(*) OVER same, -0.2) AS bandwidth
FROM (SELECT COLUMNS(['income', 'recency', 'mnt_all_prods', 'num_all_purchases', 'age'])::DOUBLE
      FROM household_features) UNPIVOT (value FOR feature IN (COLUMNS(*)))
WINDOW same AS (PARTITION BY feature)
