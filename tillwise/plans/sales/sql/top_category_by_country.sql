-- uses: sold_lines
WITH counted AS (
    SELECT n_name AS country, category, count(*) AS line_count, sum(count(*)) OVER (PARTITION BY n_name) AS lines
    FROM sold_lines JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey
    WHERE l_quantity IS NOT NULL
    GROUP BY n_name, category
    QUALIFY rank() OVER (PARTITION BY n_name ORDER BY count(*) DESC) = 1
)
SELECT country, category, line_count,
    round(10000 * line_count / lines) / 100 AS percent_of_lines,
    printf('%.2f%%', percent_of_lines) AS percent_text
FROM counted
