WITH valid AS (
    SELECT line_no, string_split(raw_line, ',') AS fields
    FROM shop_catalog_lines
    WHERE regexp_full_match(raw_line, '[0-9]{1,18}(,[^,]*){9,11}')
)
SELECT
    fields[1]::BIGINT AS product_id,
    nullif(fields[2], '') AS product_gender,
    nullif(fields[3], '') AS master_category,
    nullif(fields[4], '') AS sub_category,
    nullif(fields[5], '') AS article_type,
    nullif(fields[6], '') AS base_colour,
    nullif(fields[7], '') AS season,
    CASE WHEN regexp_full_match(fields[8], '[0-9]{4}') THEN fields[8]::INT END AS product_year,
    nullif(fields[9], '') AS product_usage,
    nullif(concat(fields[10], fields[11], fields[12]), '') AS product_name
FROM valid
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
